"""Document- and host-level quality filtering, using only built-in Spark expressions.

Each document's metrics are checked against the rules, and failures are aggregated per host. Host
failure rates are shrunk towards the corpus mean using a beta prior fitted to all hosts, so a small
host is not rejected over a few bad pages. A document is kept if both it and its host pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.sql import exprs, literal
from garimpo.llm.arrays import let, total
from garimpo.llm.corpus import read_table, tune_session, anti_join_keys
from garimpo.operators.keyed import broadcast_if_small
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import materialize

_WHITESPACE_PATTERN = literal(r"[\x09-\x0D]")
_WORD_CHAR_PATTERN = literal(r"[^\x20\x09-\x0D]")
_SYMBOL_PATTERN = literal("[#*$%&|<>]")
_UPPERCASE_PATTERN = literal(r"\p{Lu}")
# Captures the host of a URL or bare domain, without the scheme, user info, "www.", port or path.
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the failure rate above which an entire host is rejected."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    max_capital_share: float = 0.5
    min_mean_word_length: float = 2.0
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, str]:
        """Map each rule name to its SQL failure condition over the document metrics."""
        return {
            "too_short": f"n_words < {self.min_words:d}",
            "repeated_passages": f"100 * n_repeat_words > {self.max_repeat_percent:d} * n_words",
            "symbols": f"n_symbols > {literal(self.max_symbols_per_word)} * n_words",
            "repeated_lines": f"n_dup_lines > {literal(self.max_duplicate_line_share)} * n_lines",
            "capitals": f"n_capitals > {literal(self.max_capital_share)} * word_chars",
            "word_length": (
                f"word_chars < {literal(self.min_mean_word_length)} * n_words"
                f" OR word_chars > {literal(self.max_mean_word_length)} * n_words"
            ),
        }


DEFAULT_RULES = QualityRules()


def document_quality(
    spark: SparkSession, data_dir: PathLike, *, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate every document against the quality rules and the failure rate of its host."""
    return evaluate_documents(read_table(spark, data_dir, "documents"), rules=rules)


def drop_low_quality(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all columns unchanged."""
    metrics = _compute_document_metrics(documents, host_col, rules)
    rejected_hosts = (
        evaluate_hosts(metrics, rules).where("host_rejected").select("host")
    )
    valid_documents = anti_join_keys(documents, metrics.where("size(failed_rules) > 0"))
    join_condition = _extract_host(documents[host_col]) == rejected_hosts["host"]
    return valid_documents.join(
        broadcast_if_small(rejected_hosts, rejected_hosts.count()),
        join_condition,
        "anti",
    )


def evaluate_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the metrics, ``failed_rules``, host status and ``kept`` flag for each input row.

    ``host_col`` names a column of URLs or domains. Only that column, ``doc_id`` and ``text`` are
    read. ``base_failed`` flags texts that are too short or fail the repeated-passages rule.

    Null or empty texts have no words and fail as too short. Long texts are not truncated. Duplicate
    rows each count towards their host. Rows without a host are evaluated on the document rules
    only. Values equal to a threshold pass. Empty input returns no rows.
    """
    metrics = _compute_document_metrics(documents, host_col, rules)
    hosts = evaluate_hosts(metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return metrics.join(
        broadcast_if_small(hosts, hosts.count()), "host", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "size(failed_rules) = 0 AND host_rejected IS NOT TRUE AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_rejected IS TRUE AS host_rejected",
    )


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed rate and a rejection flag."""
    rule_count_exprs = [
        f"count_if(array_contains(failed_rules, '{name}')) AS n_{name}"
        for name in rules.failures()
    ]
    host_counts = materialize(
        metrics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            *exprs(
                "count(*) AS n_docs",
                "count_if(size(failed_rules) > 0) AS n_failed",
                *rule_count_exprs,
            )
        )
    )
    prior_mean, prior_strength = estimate_beta_prior(host_counts)
    smoothed_rate = f"(n_failed + {literal(prior_mean * prior_strength)}) / (n_docs + {literal(prior_strength)})"
    return host_counts.selectExpr(
        "*",
        f"{smoothed_rate} AS host_failure_rate",
        f"{smoothed_rate} > {literal(rules.max_host_failure_rate)} AS host_rejected",
    )


def estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Return the mean host failure rate and the prior's strength, as a pseudo-count of documents.

    Fits a beta-binomial to ``n_docs`` and ``n_failed`` by the method of moments. Hosts are weighted
    equally, so the largest cannot dominate the prior. Less overdispersion gives a stronger prior:
    at least two documents, as with a uniform prior, and at most the corpus size.
    """
    mean, variance, mean_inverse_size, total_docs = host_counts.selectExpr(
        "avg(n_failed / n_docs)",
        "var_samp(n_failed / n_docs)",
        "avg(1 / n_docs)",
        "sum(n_docs)",
    ).head()
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, 2.0
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, max(1 / max(correlation, 1 / (total_docs + 1)) - 1, 2.0)


def _compute_document_metrics(
    documents: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    """Materialize a narrow row of metrics per document, so each text is processed only once."""
    tune_session(documents.sparkSession)
    conditions = rules.failures()
    failed_rules_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return materialize(
        documents.select(
            "doc_id",
            _extract_host(documents[host_col]).alias("host"),
            *exprs("xxhash64(text) AS text_hash", "coalesce(text, '') AS text"),
        )
        .selectExpr(
            "* EXCEPT (text)",
            f"inline(array({_build_metrics_sql(rules.repeat_window)}))",
        )
        .selectExpr(
            "*",
            f"{conditions['too_short']} OR {conditions['repeated_passages']} AS base_failed",
            f"array_compact(array({failed_rules_sql})) AS failed_rules",
        )
    )


def _extract_host(url: Column) -> Column:
    return F.nullif(F.regexp_extract(F.lower(F.trim(url)), _HOST_PATTERN, 1), F.lit(""))


def _build_metrics_sql(window_size: int) -> str:
    """Return SQL for a struct of the metrics the rules use, from the non-null ``text`` column."""
    return let(
        f"""named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(text) - size(parts) + 1),
            'n_symbols', bigint(regexp_count(text, {_SYMBOL_PATTERN})),
            'n_capitals', bigint(regexp_count(text, {_UPPERCASE_PATTERN})),
            'n_lines', bigint(size(text_lines)),
            'n_dup_lines', bigint(size({_filter_adjacent_duplicates("text_lines")})),
            'n_repeat_words', IF(size(words) > {window_size:d}, {_count_repeated_words(window_size)}, 0L)
        )""",
        parts=f"split(regexp_replace(text, {_WHITESPACE_PATTERN}, ' '), ' ')",
        words="array_remove(parts, '')",
        text_lines=f"sort_array(filter(split(text, '\\n'), line -> line RLIKE {_WORD_CHAR_PATTERN}))",
    )


def _filter_adjacent_duplicates(sorted_array: str) -> str:
    return f"filter({sorted_array}, (item, place) -> item = get({sorted_array}, place - 1))"


def _count_repeated_words(window_size: int) -> str:
    """Return SQL that counts the ``words`` covered by repeated n-grams, compared by hash."""
    window_words = ", ".join(f"words[at + {offset}]" for offset in range(window_size))
    covered_count = let(
        total(
            f"transform(starts, (at, place) -> least(get(starts, place + 1) - at, {window_size}))"
        ),
        ordered="sort_array(transform(windows, (hash, at) -> named_struct('key', hash, 'at', at)))",
        starts="""sort_array(filter(
            ordered,
            (one, place) -> one.key IN (get(ordered, place - 1).key, get(ordered, place + 1).key)
        ).at)""",
    )
    return let(
        f"IF(size(array_distinct(windows)) = size(windows), 0L, {covered_count})",
        windows=f"transform(sequence(0, size(words) - {window_size}), at -> xxhash64({window_words}))",
    )
