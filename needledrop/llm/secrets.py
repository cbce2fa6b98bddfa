"""Incremental secret scanning over document versions, with a ledger of completed scans.

Each version is identified by the SHA-256 of its content, and each rule by that of its definition.
Only (content, rule) pairs missing from the ledger are scanned, so duplicates, reverted edits and
unchanged files are scanned once, and adding a rule does not rerun the existing ones. Everything
runs as built-in Spark functions.
"""

import codecs
import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from needledrop.files import Location, escape_glob
from needledrop.llm.corpus import text_or_empty
from needledrop.operators.joins import null_safe_join
from needledrop.plans.workspace import scratch_folder

_FINDINGS_TYPE = "array<struct<rule string, start int, end int>>"
_LEDGER_SCHEMA = f"blob_id binary, rules array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule with Java regexes for a secret's `value` and its required prefix, `lead`.

    Matches are leftmost and non-overlapping; those with a value shorter than `min_length` are then
    dropped. Neither pattern may have a capturing group, and the value must not be empty. A finding
    spans the value, or the full match if `with_lead` is set.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    with_lead: bool = False

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})({self.value})"

    @property
    def version(self) -> str:
        definition = [self.kind, self.value, self.lead, self.min_length]
        if self.with_lead and self.lead:
            definition.append("with_lead")
        return hashlib.sha256(json.dumps(definition).encode()).hexdigest()[:16]


# Values assigned to a sensitive name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules, followed by the published formats of widely used credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"[A-Za-z0-9+/=\s]{40,}",
        lead=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("service_token", r"gh[opsur]_[A-Za-z0-9]{36,}|xox[abps]-[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"[^\s/@]{3,}+(?=@)", lead=r"://[^\s/:@]++:"),
)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Add a `findings` column with the (`kind`, `start`, `end`) of each secret in `text`.

    Offsets are 0-based code point positions, end exclusive. Findings are sorted by start, then by
    rule. `ledger_path` is a folder that persists offsets, never secrets, across runs; if omitted,
    a new ledger is created in the shared scratch folder.

    Rows may represent any paths and revisions: all columns pass through, except that an existing
    `findings` column is replaced. Null or empty text has no findings, long texts are not
    truncated, duplicate rows each get a result, and empty input gives empty output.
    """
    scanned = _scan_incrementally(versions, ledger_path, rules)
    return scanned.select(
        col("row").withField("findings", col("findings")).alias("row")
    ).select("row.*")


def redact_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    marker: str = "<SECRET>",
) -> DataFrame:
    """Redact each span of `text` that `scan_secrets` finds, preserving all rows and columns.

    Overlapping findings become one `marker`. Texts without findings, including nulls, are unchanged.
    """
    text = col("row.text")
    findings = col("findings")
    redacted = when(size(findings) > 0, _redact_text(text, findings, marker)).otherwise(
        text
    )
    scanned = _scan_incrementally(versions, ledger_path, rules)
    return scanned.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per scan of a `blob_id`, with its `rules` versions and `findings`."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(escape_glob(ledger_path))


def _scan_incrementally(
    versions: DataFrame, ledger_path: str | None, rules: Sequence[Rule]
) -> DataFrame:
    """Update the ledger and return each input `row` with its `findings`."""
    if not rules:
        raise ValueError("at least one rule is needed")
    spark = versions.sparkSession
    ledger_path = ledger_path or scratch_folder(spark)
    Location(spark, ledger_path).make_folder()
    blob_id = unhex(sha2(text_or_empty(), 256)).alias("blob_id")

    blobs = versions.select(blob_id, text_or_empty().alias("text")).dropDuplicates(
        ["blob_id"]
    )
    pending_blobs = _find_pending_blobs(blobs, read_ledger(spark, ledger_path), rules)
    _scan(pending_blobs, rules).write.mode("append").parquet(ledger_path)

    current_findings = _read_current_findings(read_ledger(spark, ledger_path), rules)
    rows = versions.select(blob_id, struct("*").alias("row"))
    return null_safe_join(rows, current_findings, ["blob_id"], "left").select(
        "row", coalesce("findings", array()).alias("findings")
    )


def _find_pending_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that still need scanning, with their pending rule versions in `rules`."""
    applied_rules = ledger.groupBy("blob_id").agg(
        flatten(collect_set("rules")).alias("seen")
    )
    pending_rules = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    return (
        blobs.join(applied_rules, "blob_id", "left")
        .select("blob_id", "text", pending_rules.alias("rules"))
        .filter(size("rules") > 0)
    )


def _scan(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs into ledger rows. Spark regexes give no offsets, so use cumulative lengths."""
    matches = pending_blobs.select(
        "blob_id",
        "rules",
        inline_outer(concat(*map(_match_rule, dict.fromkeys(rules)))),
    )
    cumulative_window = Window.partitionBy("blob_id", "rule").orderBy("number")
    end = col("end")
    finding = struct("rule", (end - col("length")).alias("start"), end)
    return (
        matches.withColumn("end", F.sum("advance").over(cumulative_window).cast("int"))
        .groupBy("blob_id", "rules")
        .agg(collect_list(when(col("long_enough"), finding)).alias("findings"))
    )


def _match_rule(rule: Rule) -> Column:
    """Return a pending rule's matches with span `length` and `advance` past the previous match."""
    pattern = lit(rule.pattern)
    full_matches, values = (
        regexp_extract_all("text", pattern, group) for group in (0, 1)
    )
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        full_matches.alias("whole"),
        values.alias("value"),
    )
    matches = transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part, index: struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole" if rule.with_lead else "value"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("long_enough"),
        ),
    )
    rule_applies = array_contains("rules", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(rule_applies, matches).otherwise(array())


def _read_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the sorted `findings` of the given rules for each blob that has any."""
    rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    kinds = lit([rule.kind for rule in rules])
    sorted_findings = sort_array(collect_set(struct("start", "rank", "end")))
    findings = transform(
        sorted_findings,
        lambda finding: struct(
            element_at(kinds, finding["rank"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        ledger.select("blob_id", inline("findings"))
        .withColumn("rank", rank)
        .filter("rank > 0")
        .groupBy("blob_id")
        .agg(findings.alias("findings"))
    )


def _redact_text(text: Column, findings: Column, marker: str) -> Column:
    """Concatenate the gaps between findings, using `marker` as the separator.

    With starts and ends sorted independently, there is a gap between the n-th end and the next
    start if and only if that start is greater. Slicing fixed-width UTF-32 keeps the cost linear;
    a string substring would rescan the text from the beginning for every gap.
    """
    ends = concat(array(lit(0)), sort_array(findings["end"]))
    starts = concat(findings["start"], array(length(text) + 1))
    bounds = arrays_zip(ends.alias("after"), starts.alias("before"))
    gaps = F.filter(
        bounds, lambda gap, index: (index == 0) | (gap["before"] > gap["after"])
    )

    def join_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = substring(
                utf32_bytes, 4 * gap["after"] + 1, 4 * (gap["before"] - gap["after"])
            )
            # Prepend a BOM so the decoder doesn't strip a leading BOM that belongs to the text.
            return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return array_join(transform(gaps, extract_gap), marker)

    return transform(array(encode(text, "UTF-32")), join_gaps)[0]
