"""Generate a registry full of dirty data. All values are synthetic and made for the tests.

Low-cardinality keys and values make ties, duplicates, cycles and boundary cases occur together.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support.tables import cnpj, instant, line, root

NUM_COMPANIES = 160

MUNICIPALITY_CODES = (
    ["0101"] * 6
    + ["0202", "0303", "0404"] * 3
    + ["0909", "0808", "101", " 0202", "", None]
)
STATUSES = ["02"] * 14 + ["08"] * 3 + ["2", " 02", "ativa", "", None]
LEGAL_FORMS = ["2062"] * 5 + [
    "2054",
    "2135",
    "2135",
    "2062.0",
    "\t2062 ",
    "02054",
    "2062.5",
]
LEGAL_FORMS += ["3999", " 3085 ", "3085.0", "+2062", "", None]
SIZES = ["01"] * 4 + ["03", "05", "5", "5.0", "5.", " 05\n", "5.5", "00", "٥", "", None]
CAPITALS = [
    "1000,50",
    "500000",
    "499999,99",
    "499999,995",
    "250000.00",
    "5e6",
    " 1E5 ",
    "0,125",
]
CAPITALS += [
    "0,375",
    "-100,00",
    ",5",
    "1.250.000,00",
    "nan",
    "inf",
    "1e999",
    "5d",
    "",
    None,
]
DATES = [
    "20100101",
    "20150630",
    "20200229",
    "20240601",
    "20240602",
    "20240915",
    "20250601",
] * 2
DATES += [
    "20210229",
    "00000101",
    "00010101",
    "15821010",
    "20290101",
    "2020011",
    "20200101\n",
    None,
]
ACTIVITIES = ["4711301", "4120400", "6911701", "8610101", "5611201"] * 2
ACTIVITIES += [
    "0111301",
    "8511200",
    "9700500",
    "0400000",
    "111301",
    " 4711301",
    "4x",
    "",
    None,
]
TEXTS = [
    "CENTRO",
    " centro  ",
    "São  João",
    'BLOCO "B", FUNDOS',
    "A\r\nB",
    "C\\",
    "NA",
    "",
    None,
]
EMAILS = ["a@x.example", " A@X.example ", "É@x.example", "a@@x", "@x", "x@", "", None]
POSTCODES = [
    "11000000",
    "11050-123",
    "11 099 999",
    "11100000",
    "12000000",
    "1100000",
    "",
    None,
]
NAMES = [
    "ANA BEL ZIR",
    " ana bel zir ",
    "ANA B. ZIR",
    "ANA  BEL ZIR",
    "JOÃO VUX",
    " ",
    None,
]
ARRIVAL_TIMES = ["2026-06-30 23:59:59", "2026-07-01", "2026-12-31"]
WORDS = ["PADARIA", "OFICINA", "MERCADO", "CLÍNICA"]
MALFORMED_LINES = [None, "", " ", '"00000001";"A"', '"00000001";"A"B";"";"";"";""']
MALFORMED_LINES += ['"1";"";"";"";"";""', '"0000000A";"";"";"";"";""']
MALFORMED_LINES += [
    '"00000001";"A";"";"";"";""\n',
    '"00000001";"A";"";"";"";"";""',
    '"00000001";"A',
]

REGION = [
    dict(
        zip(
            ("rf", "municipio_nome", "ibge", "uf", "cep_inicio", "cep_fim"),
            row,
            strict=True,
        )
    )
    for row in [
        ("0101", "ALTO", "7000001", "XA", "11000", "11099"),
        ("0202", ' D\'ÁGUA, "SUL" ', "7000002", "XA", "11050", "11100"),
        ("0303", "ALTO", "7000002", "XB", "11900", "11100"),
        ("0404", "", None, "XB", None, "12000"),
        ("404", "SEM ZERO", "12345678901", "XB", "1200", "12000"),
        ("0505", "VAZIO", "x", None, "99990", "99999"),
    ]
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, enforcing only the key constraints the real data guarantees."""
    generator = _RowGenerator(seed)
    establishments = [
        generator.office(company_id, branch)
        for company_id in range(5, NUM_COMPANIES + 5)
        for branch in range(1, generator.choice([2, 2, 3, 5]))
    ]
    # Add CNPJ format variants that normalize to the same key.
    establishments += [
        generator.office(n, 1) | {"cnpj": cnpj(n).lstrip("0")} for n in range(5, 60, 2)
    ]
    establishments += [
        generator.office(n, 1) | {"cnpj": cnpj(n) + ".0"} for n in range(5, 60, 3)
    ]
    return {
        "estabelecimento": generator.repeated(establishments),
        "empresas": generator.repeated(
            [generator.company(company_id) for company_id in range(NUM_COMPANIES)]
        ),
        "socios": generator.repeated([generator.partner() for _ in range(260)]),
        "cadastro_bruto": generator.repeated(
            [generator.dump_row() for _ in range(250)]
        ),
        "empresas_linhas": [generator.line(line_id) for line_id in range(150)],
        "estabelecimento_mudancas": generator.repeated(
            [generator.change(i) for i in range(500)]
        ),
        "movimentos_emprego": generator.repeated(
            [generator.movement(i) for i in range(300)]
        ),
        "prospeccoes": generator.repeated([generator.contact(i) for i in range(150)]),
        "municipios_dim": REGION,
        "volumes_esperados": [
            {"municipio_nome": name, "minimo": min_count, "maximo": max_count}
            for name, min_count, max_count in [
                ("ALTO", 1, 5),
                ("alto", 0, 9),
                ("", 1, 999),
                ("VAZIO", 1, 2),
            ]
        ],
        "setores_oficiais": [generator.official_count() for _ in range(60)],
    }


class _RowGenerator(random.Random):
    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def moment(self):
        """Return a timestamp biased toward ties, midnights and one-week gaps, or sometimes None."""
        day = instant("2026-06-01") + timedelta(
            days=self.choice([0, 7, 30, 37, 92, 153, 160, 183])
        )
        offset = timedelta(
            microseconds=self.choice([0, 0, -1, 1, 1_500_000, 50_000_000_000])
        )
        return self.choice([day + offset] * 15 + [None])

    def office(self, company_id: int, branch: int) -> dict:
        secondary_codes = self.choices(
            [code for code in ACTIVITIES if code], k=self.randrange(5)
        )
        return {
            "cnpj": cnpj(company_id, branch),
            "cnpj_basico": root(company_id),
            "matriz_filial": self.choice(
                ["1"] * (12 if branch == 1 else 1) + ["2", "2", None]
            ),
            "nome_fantasia": self.choice([*WORDS, None]),
            "situacao_cadastral": self.choice(STATUSES),
            "data_situacao_cadastral": self.choice(DATES),
            "data_inicio_atividades": self.choice(DATES),
            "cnae_fiscal": self.choice(ACTIVITIES),
            "cnae_fiscal_secundaria": ",".join(secondary_codes) or None,
            "complemento": self.choice(TEXTS),
            "bairro": self.choice(TEXTS),
            "cep": self.choice(POSTCODES),
            "uf": self.choice(["XA", "XA", "XB", "xa", "É/", "", None]),
            "municipio": self.choice(MUNICIPALITY_CODES),
            "ddd1": self.choice(["13", "013", "13.0", "0", "-1", None]),
            "telefone1": self.choice(
                ["3000", "3000.0", str(4000 + company_id), "0000-0000", None]
            ),
            "correio_eletronico": self.choice([*EMAILS, f"{company_id}@x.example"]),
        }

    def company(self, company_id: int) -> dict:
        return {
            "cnpj_basico": root(company_id),
            "razao_social": self.choice(
                [f"{word} ZIRVUX LTDA" for word in WORDS] + TEXTS
            ),
            "natureza_juridica": self.choice(LEGAL_FORMS),
            "qualificacao_responsavel": self.choice(["49", None]),
            "porte_empresa": self.choice(SIZES),
            "capital_social": self.choice(CAPITALS),
        }

    def partner(self) -> dict:
        partner_type = self.choice(["1", "1", "2", "2", "2", "3", None])
        owner_cnpj = cnpj(self.randrange(NUM_COMPANIES + 10))
        tax_id = owner_cnpj if partner_type == "1" else f"***{self.randrange(12):06d}**"
        return {
            "cnpj_basico": root(self.randrange(NUM_COMPANIES + 10)),
            "identificador_de_socio": partner_type,
            "nome_socio": self.choice(NAMES),
            "cnpj_cpf_socio": self.choice([tax_id] * 12 + [tax_id[1:], "", None]),
        }

    def dump_row(self) -> dict:
        company_id = self.randrange(40)
        return (self.office(company_id, 1) | self.company(company_id)) | {
            "cnpj_basico": self.choice(
                [root(company_id), str(company_id), f"{company_id}.0", None]
            ),
            "cnpj_ordem": self.choice(["0001", "1", "1.0", "00001", None]),
            "cnpj_dv": self.choice(["00", "0", "", None]),
            "data_abertura": self.choice(DATES),
        }

    def line(self, line_id: int) -> dict:
        record = self.company(self.randrange(NUM_COMPANIES - 20, NUM_COMPANIES + 20))
        valid_row = line(
            line_id, self.choice(["2026-06", "2026-07", "2026-08"]), record
        )
        return valid_row | {
            "arquivo": self.choice(["a.csv", "b.csv", ""]),
            "linha": (
                valid_row["linha"]
                if self.random() < 0.7
                else self.choice(MALFORMED_LINES)
            ),
        }

    def change(self, change_id: int) -> dict:
        company_id = self.choice(
            [7, self.randrange(NUM_COMPANIES + 10), self.randrange(NUM_COMPANIES + 10)]
        )
        return self.office(company_id, self.choice([1, 1, 1, 9])) | {
            "mudanca_id": change_id,
            "operacao": self.choice(["U"] * 8 + ["I", "I", "D", "D", "u", None]),
            "alterado_em": self.moment(),
            "recebido_em": instant(self.choice(ARRIVAL_TIMES)),
        }

    def movement(self, movement_id: int) -> dict:
        day = date(2026, 1, 1) + timedelta(days=self.choice([0, 30, 31, 90]))
        delay = timedelta(days=self.choice([1, 31]), seconds=self.choice([0, -1]))
        return {
            "movimento_id": movement_id,
            "municipio": self.choice([101, 101, 202, 303, 404, 909, 0, None]),
            "cnae_fiscal": self.choice(ACTIVITIES),
            "movimento": self.choice([1, 1, 1, -1, -1, 0, 2, None]),
            "data_movimento": self.choice([day] * 9 + [None]),
            "declarado_em": instant(day.isoformat()) + delay,
        }

    def contact(self, contact_id: int) -> dict:
        random_root = root(self.randrange(NUM_COMPANIES + 10))
        return {
            "contato_id": contact_id,
            "cnpj_basico": self.choice([random_root] * 6 + [root(7), None]),
            "contatado_em": self.moment(),
            "registrado_em": instant("2026-12-01"),
            "canal": self.choice(["email", "EMAIL", "visita", None]),
            "convertido": self.choice([True, False, False, False, None]),
            "ticket_mensal": self.choice(
                [Decimal("99.90"), Decimal("1500.00"), Decimal(0), None]
            ),
            "meses_contrato": self.choice([12, 24, 0, None]),
        }

    def official_count(self) -> dict:
        return {
            "ibge": self.choice(["7000001", "7000002", "7000009"]),
            "municipio_nome": self.choice(TEXTS),
            "secao_cnae": self.choice(["F", "G", "M", "U", None]),
            "secao_nome": self.choice(["Seção", "Total", "total", " Total", None]),
            "n_empresas": self.choice(
                ["12", " 7 ", "+3.00", "-4", "1.5", "X", "-", "", None]
            ),
            "ano_referencia": self.choice(["2025", "2025", "2024"]),
        }
