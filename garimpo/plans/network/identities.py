"""Entity resolution for partner rows that refer to the same person.

The registry exposes only six digits of a person's CPF, which many people share, and a name that may
be abbreviated or missing. A row with a masked CPF and a full name identifies a person on its own.
An incomplete row is matched to such a person only if there is exactly one candidate in the
narrowest scope that has any: the same company, then its head office's municipality, then the
country. Otherwise it keeps its own identity, since a false match would merge two economic groups.

Candidates are generated with a blocking key: the masked CPF plus the name's initials, or whichever
field is present. A candidate matches if every word in the row agrees with the candidate's name.
Matches are aggregated per distinct match key, flagged as unique or ambiguous, and joined back to
the incomplete rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.sql import exprs
from garimpo.functions.text import normalize_person_name
from garimpo.operators.extraction import IS_HEAD_OFFICE
from garimpo.operators.keyed import first_per_key, join_aggregate
from garimpo.operators.partners import IS_PERSON_PARTNER
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import materialize

_NAME_VARIANT_KEY = ["cnpj_basico", "cnpj_cpf_socio", "nome_socio"]

# Portuguese name particles, which abbreviated names include inconsistently. "E." is treated as an
# initial.
_NAME_PARTICLE_PATTERN = r"(?i)(?<=\S)\s++(?:d[aeo]s?|e)(?=\s++\S)"

_INITIALS_SQL = "array_join(transform(words, word -> left(word, 1)), '')"
_WORDS_MATCH_SQL = """forall(
    zip_with(written, words, (given, word) -> given IS NULL OR given IN (word, left(word, 1))),
    agrees -> agrees
)"""

# SQL expression for the blocking key of each type of incomplete row.
_BLOCKING_KEYS = {
    "abbreviated_name": f"concat(number, '|', {_INITIALS_SQL})",
    "missing_name": "number",
    "missing_number": "name",
}

_MATCH_SCOPES_SQL = """stack(3,
    1, 'company', cnpj_basico,
    2, 'municipality', municipio,
    3, 'country', '') AS (width, circle, place)"""


def resolve_partner_identities(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Assign a resolved person ID to each partner name variant in each company.

    ``partner_rows`` counts the rows with that variant and ``evidence`` indicates what is missing.
    ``matched_within`` is the scope in which an incomplete variant was matched, if any.
    """
    registry = Registry(spark, data_dir)
    return resolve_persons(registry.partners, registry.establishments)


def corrected_partner_counts(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List and rescore the region's companies that have fewer distinct partners than partner rows.

    The original score counts rows, so a person listed twice earns the points for multiple partners.
    This job deduplicates individuals by resolved identity and other partners by tax ID and name.
    ``loses_lead`` flags the leads that qualify only because of such duplicates.
    """
    funnel = Funnel(spark, data_dir, rules)
    registry = funnel.registry
    identities = resolve_persons(registry.partners, registry.establishments)
    other_partners = registry.partners.where(
        f"({IS_PERSON_PARTNER}) IS NOT TRUE"
    ).select(
        "cnpj_basico",
        F.to_json(
            F.array(
                "identificador_de_socio",
                "cnpj_cpf_socio",
                normalize_person_name("nome_socio"),
            )
        ),
    )
    partner_counts = (
        identities.select("cnpj_basico", "person_id")
        .union(other_partners)
        .groupBy("cnpj_basico")
        .agg(F.expr("count(DISTINCT person_id) AS partners"))
    )
    min_partners = rules.min_partners
    deduction_sql = f"IF(qtd_socios >= {min_partners} AND partners < {min_partners}, {rules.weights.partners}, 0)"
    return (
        funnel.best_rows("qtd_socios")
        .join(partner_counts, "cnpj_basico")
        .where("partners < qtd_socios")
        .selectExpr(
            "cnpj_basico",
            "qtd_socios",
            "partners",
            "score",
            f"score - {deduction_sql} AS corrected_score",
            f"score >= {rules.lead_cut} AND corrected_score < {rules.lead_cut} AS loses_lead",
        )
    )


def resolve_persons(partners: DataFrame, establishments: DataFrame) -> DataFrame:
    """Resolve partner identities in the given DataFrames. See ``resolve_partner_identities``."""
    name_variants = materialize(_get_name_variants(partners, establishments))
    complete = name_variants.where("evidence = 'complete'")
    incomplete = name_variants.where("evidence <> 'complete'")
    resolved = complete.selectExpr(
        "*", "own AS person", "string(NULL) AS matched_within"
    )
    return resolved.unionByName(
        _match_incomplete_identities(incomplete, complete)
    ).selectExpr(
        *_NAME_VARIANT_KEY,
        "partner_rows",
        "person.id AS person_id",
        "person.name AS person_name",
        "evidence",
        "matched_within",
    )


def _get_name_variants(partners: DataFrame, establishments: DataFrame) -> DataFrame:
    """Return the distinct name variants, each with its identity before matching in ``own``."""
    head_offices = (
        establishments.where(f"{IS_HEAD_OFFICE} AND municipio <> ''")
        .groupBy("cnpj_basico")
        .agg(F.expr("min(municipio) AS municipio"))
    )
    name_variants = partners.where(IS_PERSON_PARTNER).groupBy(*_NAME_VARIANT_KEY)
    # A CPF and name, even abbreviated, give a global ID. If either is missing, scope it by company.
    scope_sql = "IF(number IS NULL OR name IS NULL, cnpj_basico, NULL)"
    person_id_sql = f"left(sha2(to_json(array(number, name, {scope_sql})), 256), 32)"
    return (
        join_aggregate(
            name_variants.agg(F.expr("count(*) AS partner_rows")),
            head_offices,
            "cnpj_basico",
        )
        .withColumns(
            {
                "number": F.expr(
                    r"nullif(regexp_replace(cnpj_cpf_socio, r'\D', ''), '')"
                ),
                "name": normalize_person_name("nome_socio"),
                "words": F.regexp_replace("nome_socio", _NAME_PARTICLE_PATTERN, ""),
            }
        )
        .withColumn("words", F.split(normalize_person_name("words"), " "))
        .selectExpr(
            "*",
            f"named_struct('id', {person_id_sql}, 'name', name) AS own",
            """CASE WHEN number IS NULL AND name IS NULL THEN 'anonymous'
                    WHEN number IS NULL THEN 'missing_number'
                    WHEN name IS NULL THEN 'missing_name'
                    WHEN exists(words, word -> length(word) = 1) THEN 'abbreviated_name'
                    ELSE 'complete' END AS evidence""",
        )
    )


def _match_incomplete_identities(
    incomplete: DataFrame, complete: DataFrame
) -> DataFrame:
    """Return the incomplete name variants with their resolved ``person`` and match scope."""
    blocking_key_cases = " ".join(
        f"WHEN '{kind}' THEN {sql}" for kind, sql in _BLOCKING_KEYS.items()
    )
    unresolved = incomplete.selectExpr(
        "*",
        f"CASE evidence {blocking_key_cases} END AS clue",
        "coalesce(words, array()) AS written",
    )

    stack_args = ", ".join(f"'{kind}', {sql}" for kind, sql in _BLOCKING_KEYS.items())
    candidates = complete.selectExpr(
        "cnpj_basico",
        "municipio",
        "own",
        "words",
        f"stack({len(_BLOCKING_KEYS)}, {stack_args}) AS (evidence, clue)",
    )
    match_key = ["evidence", "clue", "written"]
    matches = (
        join_aggregate(
            candidates,
            unresolved.select(match_key).distinct(),
            ["evidence", "clue"],
            "inner",
        )
        .where(_WORDS_MATCH_SQL)
        .selectExpr("*", _MATCH_SCOPES_SQL)
        .groupBy(*match_key, "circle", "place")
        .agg(*exprs("min(own) AS fit", "min(own) = max(own) AS is_sole"))
    )
    joined = join_aggregate(
        unresolved.selectExpr("*", _MATCH_SCOPES_SQL),
        matches,
        [*match_key, "circle", "place"],
    )
    return first_per_key(
        joined, _NAME_VARIANT_KEY, ["fit IS NULL", "width"]
    ).selectExpr(
        *incomplete.columns,
        "IF(is_sole, fit, own) AS person",
        "IF(is_sole, circle, NULL) AS matched_within",
    )
