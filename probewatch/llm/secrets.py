"""Incremental secret scanning with a blob ledger, implemented entirely with Spark SQL expressions.

Each file version is content-addressed by the SHA-256 digest of its text, and each rule by a digest
of its definition. The ledger records the scanned (blob, rule) pairs and their findings, so later
runs scan only new blobs, and rescan known blobs only with new or changed rules. It stores match
offsets, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from probewatch.functions.records import explode_structs, make_struct
from probewatch.llm.support.frames import AliasedInput, content_digest, or_empty
from probewatch.operators.joins import skew_safe_join
from probewatch.storage.scratch import materialize, scratch_scope
from probewatch.storage.store import Snapshot, Store

# Broadcast up to this many unscanned blob digests to avoid shuffling already scanned text.
MAX_BROADCAST_BLOBS = 20_000


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    A match is dropped if capture group `group` is shorter than `min_length`. A finding spans the
    whole match. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus PEM private key headers, JSON Web Tokens, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


class SecretLedger:
    """A scan ledger stored in a directory. An interrupted scan leaves it unchanged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def scan(
        self, versions: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> DataFrame:
        """Add `findings` to every row, scanning its `text` only with rules not yet applied to it.

        Other columns, such as a path or commit, are passed through and may contain nulls or
        duplicates. Each finding has `kind`, `start` and `end`, with offsets in code points and an
        exclusive end. Findings are sorted by start, then by the order of `rules`. Null text is
        treated as empty.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("a scan needs at least one rule")
        aliased = AliasedInput(versions, "text")
        rows = aliased.rows.withColumn("blob", content_digest(or_empty("text")))
        self._record(rows.select("blob", or_empty("text").alias("text")), rules)

        blob_findings = _findings_by_blob(self.store.read("findings"), rules)
        empty_array = array().cast(blob_findings.schema["findings"].dataType)
        joined = skew_safe_join(rows.drop("text"), blob_findings, ["blob"], "left")
        return aliased.restore(joined, findings=coalesce("findings", empty_array))

    @scratch_scope()
    def _record(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> None:
        ledger = self.store.snapshot()
        unscanned = materialize(_find_unscanned_blobs(blobs, ledger, rules))
        n_unscanned = unscanned.count()
        if not n_unscanned and ledger.versions("scanned"):
            return
        if n_unscanned <= MAX_BROADCAST_BLOBS:
            blobs = blobs.join(broadcast(unscanned.select("blob")), "blob", "semi")
        pending_blobs = blobs.dropDuplicates(["blob"]).join(unscanned, "blob")
        with self.store.commit() as commit:
            commit.append("findings", _scan_blobs(pending_blobs, rules))
            commit.append("scanned", unscanned)


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: Snapshot, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each distinct `blob` that still needs scanning, with its pending `rule_versions`."""
    required_versions = lit([rule.version for rule in rules])
    unique_blobs = blobs.select("blob").distinct()
    if not ledger.versions("scanned"):
        return unique_blobs.withColumn("rule_versions", required_versions)
    scanned_versions = flatten(collect_list("rule_versions"))
    return (
        unique_blobs.join(ledger.read("scanned"), "blob", "left")
        .groupBy("blob")
        .agg(array_except(required_versions, scanned_versions).alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return `blob`, `rule_version`, `start` and `end` for each finding.

    Spark returns regex matches but not their offsets. Splitting on the same pattern gives the gaps
    between matches, and a running sum of gap and match lengths gives the offsets in linear time.
    """
    rule_matches = (
        make_struct(rule_version=lit(rule.version), steps=_match_segments(rule))
        for rule in rules
    )
    running_window = Window.partitionBy("blob", "rule_version").orderBy("place")
    end_offset = F.sum(col("step.gap").cast("bigint") + col("step.length")).over(
        running_window
    )
    return (
        pending_blobs.select("blob", explode_structs(rule_matches))
        .select("blob", "rule_version", posexplode("steps").alias("place", "step"))
        .withColumn("end", end_offset)
        .filter(col("step.passes"))
        .select(
            "blob",
            "rule_version",
            (col("end") - col("step.length")).alias("start"),
            "end",
        )
    )


def _match_segments(rule: SecretRule) -> Column:
    """Return each match's preceding `gap`, its `length`, and whether it `passes` the length check.

    The result is null if the rule is not pending for the blob or has no matches.
    """
    pattern = lit(rule.pattern)
    captures = regexp_extract_all("text", pattern, rule.group)
    segments = arrays_zip(
        transform(split("text", rule.pattern), lambda gap: length(gap)),
        transform(regexp_extract_all("text", pattern, 0), lambda match: length(match)),
        transform(captures, lambda capture: length(capture) >= rule.min_length),
    ).cast("array<struct<gap: int, length: int, passes: boolean>>")
    is_pending = array_contains("rule_versions", rule.version)
    return when(is_pending & col("text").rlike(rule.pattern), segments)


def _findings_by_blob(findings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    )
    kinds = lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        return make_struct(
            kind=element_at(kinds, finding["rule"]),
            start=finding["start"],
            end=finding["end"],
        )

    sorted_findings = array_sort(collect_list(struct("start", "rule", "end")))
    return (
        findings.withColumn("rule", rule_position.cast("int"))
        .filter(col("rule") > 0)
        .groupBy("blob")
        .agg(transform(sorted_findings, resolve_kind).alias("findings"))
    )
