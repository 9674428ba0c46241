"""Jobs that train models on registry data and sales outcomes."""
