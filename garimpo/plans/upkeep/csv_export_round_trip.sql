SELECT nullif(COLUMNS(*), '') AS '\0' FROM estabelecimento
