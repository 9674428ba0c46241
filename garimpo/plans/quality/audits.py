"""Audit the rows that the pipeline drops, duplicates or cannot parse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions import scoring
from garimpo.functions.sql import create_literal_df, exprs, literal
from garimpo.operators import cleaning
from garimpo.operators.extraction import IS_ACTIVE, IS_HEAD_OFFICE
from garimpo.operators.keyed import join_labels_to_summary
from garimpo.operators.leads import with_score
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, HIGH_TICKET, INACTIVE, LOW_TICKET, Rules
from garimpo.sources import schemas
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry


def cleaning_audit(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows loaded, discarded and segmented during cleaning, for both input layouts."""
    funnel = Funnel(spark, data_dir, rules)

    def audit_layout(layout: str, df: DataFrame) -> DataFrame:
        df = cleaning.normalize_column_names(df)
        flagged = df.selectExpr(
            "*",
            f"{cleaning.has_excluded_form(df, rules)} AS is_excluded",
            f"{cleaning.is_eligible(df, rules)} AS is_kept",
        )
        segments = {
            "high_ticket": HIGH_TICKET,
            "low_ticket": LOW_TICKET,
            "inactive": INACTIVE,
        }
        return cleaning.classify(flagged, rules).selectExpr(
            f"{literal(layout)} AS layout",
            "count(*) AS loaded",
            "count_if(is_excluded) AS excluded_form",
            "count_if(NOT is_excluded AND NOT is_kept) AS missing_key",
            "count_if(is_kept) AS kept",
            *(
                f"count_if(is_kept AND segmento = {literal(segment)}) AS {name}"
                for name, segment in segments.items()
            ),
        )

    return audit_layout("extract", funnel.extracted).union(
        audit_layout("dump", funnel.registry.dump)
    )


def extraction_funnel(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows and companies remaining after each step from registry to lead list.

    Each row is flagged with the steps it passes, so one aggregation by company covers all steps.
    """
    funnel = Funnel(spark, data_dir, rules)
    pre_join_steps = {
        "registry": "true",
        "region": "municipio_nome IS NOT NULL",
        "active": IS_ACTIVE,
        "head_office": IS_HEAD_OFFICE,
    }
    post_join_steps = {
        "extracted": "true",
        "cleaned": "is_kept",
        "qualified": f"{scoring.IN_ACTIVE_SEGMENT} AND score >= {rules.lead_cut:d}",
    }
    establishments = funnel.region.named(funnel.registry.establishments, how="left")
    is_eligible = cleaning.is_eligible(funnel.extracted, rules)
    classified = cleaning.classify(
        funnel.extracted.selectExpr("*", f"{is_eligible} AS is_kept"), rules
    )
    step_flags = _flag_passed_steps(establishments, pre_join_steps).unionByName(
        _flag_passed_steps(with_score(classified, rules), post_join_steps),
        allowMissingColumns=True,
    )

    steps = [*pre_join_steps, *post_join_steps]
    companies = step_flags.groupBy("cnpj_basico").agg(
        *exprs(*(f"count_if({step}) AS {step}" for step in steps))
    )
    companies = companies.selectExpr("*", "least(qualified, 1) AS leads")
    stack_args = ", ".join(
        f"{step_no}, {literal(step)}, coalesce(sum({step}), 0), count_if({step} > 0)"
        for step_no, step in enumerate([*steps, "leads"], start=1)
    )
    return companies.selectExpr(
        f"stack({len(steps) + 1}, {stack_args}) AS (step_no, step, row_count, companies)"
    ).selectExpr(
        "*",
        "coalesce(lag(companies) OVER (ORDER BY step_no) - companies, 0) AS companies_lost",
    )


def registry_integrity_audit(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """List the companies whose rows would be dropped or duplicated by the extraction joins.

    The three tables are unioned and aggregated by company instead of joined, which avoids skew from
    companies with very many branches or partners.
    """
    registry = Registry(spark, data_dir)
    offices = (
        registry.establishments.groupBy("cnpj_basico", "cnpj")
        .agg(
            *exprs(
                "count(*) AS office_rows", f"max(int({IS_HEAD_OFFICE})) AS head_offices"
            )
        )
        .selectExpr("cnpj_basico", "1 AS offices", "office_rows", "head_offices")
    )
    combined = offices.unionByName(
        registry.companies.selectExpr("cnpj_basico", "1 AS company_rows"),
        allowMissingColumns=True,
    ).unionByName(
        registry.partners.selectExpr("cnpj_basico", "1 AS partner_rows"),
        allowMissingColumns=True,
    )
    count_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in combined.columns[1:]
    )
    # SQL for each issue's affected count. An issue is reported when its count is positive.
    issues = {
        "no_company": "IF(company_rows = 0, offices, 0)",
        "no_establishment": "IF(company_rows > 0 AND offices = 0, 1L, 0)",
        "no_head_office": "IF(head_offices = 0, offices, 0)",
        "several_head_offices": "IF(head_offices > 1, head_offices, 0)",
        "repeated_company": "company_rows - 1",
        "repeated_establishment": "office_rows - offices",
        "orphan_partners": "IF(company_rows = 0, partner_rows, 0)",
    }
    stack_args = ", ".join(
        f"{literal(issue)}, {count_sql}" for issue, count_sql in issues.items()
    )
    return (
        combined.groupBy("cnpj_basico")
        .agg(*exprs(*count_exprs))
        .selectExpr(
            "cnpj_basico", f"stack({len(issues)}, {stack_args}) AS (issue, affected)"
        )
        .where("affected > 0")
    )


def registry_column_profile(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Profile each registry snapshot column: null, blank and exact distinct counts, and lengths."""
    registry = Registry(spark, data_dir)
    return profile_columns(
        {
            schemas.ESTABLISHMENTS.name: registry.establishments,
            schemas.COMPANIES.name: registry.companies,
            schemas.PARTNERS.name: registry.partners,
        }
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile string columns in a single scan per table, evaluating each distinct value once."""
    labels: list[tuple[int, str, str]] = []
    unpivoted_dfs = []
    for table, df in tables.items():
        values = df.select(F.posexplode(F.array(*df.columns)).alias("at", "value"))
        unpivoted_dfs.append(
            values.selectExpr(f"{len(labels)} + at AS column_id", "value")
        )
        labels += [
            (column_id, table, column)
            for column_id, column in enumerate(df.columns, len(labels))
        ]

    count_metrics = {
        "row_count": "sum(count)",
        "null_count": "sum(count) FILTER (WHERE value IS NULL)",
        "blank_count": "sum(count) FILTER (WHERE trim(value) = '')",
        "distinct_count": "count(value)",
    }
    length_metrics = {
        "min_length": "min(length(value))",
        "max_length": "max(length(value))",
    }
    stats_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            *exprs(
                *(
                    f"{sql} AS {name}"
                    for name, sql in (count_metrics | length_metrics).items()
                )
            )
        )
    )
    label_columns = ["column_id", "table_name", "column_name"]
    labels_df = create_literal_df(stats_df.sparkSession, label_columns, labels)
    return (
        join_labels_to_summary(labels_df, stats_df)
        .drop("column_id")
        .fillna(0, list(count_metrics))
    )


def _flag_passed_steps(df: DataFrame, steps: dict[str, str]) -> DataFrame:
    """Return each row's CNPJ root and a flag per step for passing it and all earlier steps."""
    conditions = list(steps.values())
    return df.selectExpr(
        "cnpj_basico",
        *(
            f"{' AND '.join(conditions[:step_no])} AS {step}"
            for step_no, step in enumerate(steps, start=1)
        ),
    )
