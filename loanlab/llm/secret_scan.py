"""Incremental secret scanning, backed by a ledger of completed scans.

Each file version is identified by its content hash, called a *blob*. The ledger records which rule versions have been
applied to each blob, along with their findings. A run scans only the (blob, rule version) pairs missing from the
ledger, then joins the findings back to every location of the blob. Copied, renamed or reverted files therefore need no
rescan, and editing a rule reruns only that rule.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.llm.bloom import BloomFilter
from loanlab.llm.corpus import content_hash, text_or_empty
from loanlab.llm.spans import (
    SPANS_TYPE,
    kind_rank,
    match_spans,
    empty_spans,
    sort_spans,
    span,
    filter_spans_by_kind,
)
from loanlab.operators.joins import lookup_join
from loanlab.operators.merging import all_rows
from loanlab.sources.scratch import materialize, scratch_folder, scratch_scope
from loanlab.sources.storage import StoredTable


@dataclass(frozen=True)
class Rule:
    """A Java regex for one kind of secret. A match needs at least ``min_length`` characters in capture ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: Column) -> Column:
        """Return the spans of the full matches, with the rule's version as their kind."""
        return match_spans(
            text,
            self.version,
            self.pattern,
            self._is_long_enough if self.min_length else None,
        )

    def _is_long_enough(self, match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, self.pattern, self.group))
            >= self.min_length
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Published key and token formats that indicate a secret regardless of context.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    Rule("forge_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A persistent table of scans. Each row has a blob, the rule versions applied to it, and the matched spans.

    Only offsets are stored, never secret values. Each run's scans are appended atomically.
    """

    _SCHEMA = (
        f"struct<blob: binary, rule_versions: array<string>, findings: {SPANS_TYPE}>"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        empty_scans = (
            spark.range(0)
            .select(F.lit(None).cast(self._SCHEMA).alias("scan"))
            .select("scan.*")
        )
        self._table = StoredTable(spark, path, all_rows, lambda: empty_scans)

    def scans(self) -> DataFrame:
        return self._table.read()

    def with_unseen_rules(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Add the ``rule_versions`` not yet applied to each of the distinct ``blobs``."""
        applied = (
            self.scans()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        missing = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        return blobs.join(applied, "blob", "left").select(
            *blobs.columns, missing.alias("rule_versions")
        )

    def scan(self, pending: DataFrame, rules: Sequence[Rule]) -> None:
        """Scan each blob's ``text`` with the rules in its ``rule_versions`` and append the results to the ledger."""
        findings = [
            F.when(
                F.array_contains("rule_versions", rule.version),
                rule.find(F.col("text")),
            ).otherwise(empty_spans())
            for rule in rules
        ]
        self._table.append(
            pending.select(
                "blob", "rule_versions", F.concat(*findings).alias("findings")
            ).distinct()
        )

    def secrets(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the ``secrets`` found by ``rules`` for each blob that has any, ignoring other rule versions."""
        versions = [rule.version for rule in rules]
        kinds = F.lit([rule.kind for rule in rules])
        current = self.scans().select(
            "blob", filter_spans_by_kind(F.col("findings"), *versions).alias("findings")
        )
        merged = sort_spans(
            F.flatten(F.collect_list("findings")),
            lambda s: (s["start"], kind_rank(s, versions)),
        )
        secrets = F.transform(
            merged,
            lambda s: span(kinds[kind_rank(s, versions) - 1], s["start"], s["end"]),
        )
        return (
            current.filter(F.size("findings") > 0)
            .groupBy("blob")
            .agg(secrets.alias("secrets"))
        )

    def compact(self) -> None:
        """Compact the scans from all runs into one set of files."""
        self._table.compact()


def find_secrets(
    docs: DataFrame,
    location_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    ledger: BlobLedger | None = None,
) -> DataFrame:
    """Return each input row's ``location_cols``, such as path and commit, and the spans of its ``secrets``.

    Spans are ordered by start, then by rule. Texts are never truncated; null and empty texts have no spans. Locations
    may be null or duplicated, and other columns are ignored. If ``ledger`` is omitted, a temporary one is used.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and a kind of its own to each")
    spark = docs.sparkSession
    ledger = ledger or BlobLedger(spark, scratch_folder(spark))
    content = text_or_empty(text_col)
    hashed_docs = docs.select(
        F.struct(*location_cols),
        F.xxhash64(*location_cols),
        content_hash(content),
        content,
    )
    hashed_docs = hashed_docs.toDF("location", "place", "blob", "text")
    locations = materialize(hashed_docs.drop("text"))

    with scratch_scope():
        blobs = locations.groupBy("blob").agg(
            F.min("place").alias("place"), F.count("*").alias("copies")
        )
        backlog = materialize(ledger.with_unseen_rules(blobs, rules))
        if not backlog.filter(F.size("rule_versions") > 0).isEmpty():
            ledger.scan(_get_unscanned_texts(hashed_docs, backlog, rules), rules)

    results = lookup_join(locations, ledger.secrets(rules), ["blob"])
    return results.select(
        "location.*", F.coalesce("secrets", empty_spans()).alias("secrets")
    )


def _get_unscanned_texts(
    hashed_docs: DataFrame, backlog: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one ``text`` per blob with pending ``rule_versions``, shuffling few texts on any run.

    New blobs without duplicates bypass the join, and fully scanned blobs are filtered out before it. Every other blob
    is fetched from one of its locations. The join key includes the location hash so that duplicates cause no skew.
    """
    blob = F.col("blob")
    num_pending_rules = F.size("rule_versions")
    needs_lookup = backlog.filter(
        (F.col("copies") > 1) | (num_pending_rules < len(rules))
    )
    lookup_docs, new_docs = BloomFilter.of(needs_lookup, blob).split(hashed_docs, blob)

    pending = backlog.filter(num_pending_rules > 0)
    join_key = F.struct("blob", "place")
    candidates, _ = BloomFilter.of(pending, join_key).split(lookup_docs, join_key)
    fetched = candidates.join(pending, ["blob", "place"]).select(
        "blob", "text", "rule_versions"
    )
    return fetched.union(
        new_docs.select("blob", "text", F.lit([rule.version for rule in rules]))
    )
