"""Incremental secret scanning across file versions, deduplicated by content hash."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import checkpoint, fits_broadcast
from routecast.llm.expressions import matches, text_or_empty
from routecast.llm.frames import MAX_BROADCAST_BYTES
from routecast.operators.joins import splittable_join
from routecast.sources.table import Table

LEDGER_SCHEMA = {
    "blob": "binary",
    "rules": "array<string>",
    "findings": "array<struct<start:int,end:int,kind:string,rule:string>>",
}


@dataclass(frozen=True)
class SecretRule:
    """Reports the leftmost, non-overlapping matches of ``pattern`` that also match ``accept``."""

    kind: str
    pattern: str
    accept: str = ""

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def findings(self, text: Column) -> Column:
        """Return the spans of ``text`` that match this rule."""
        rule_fields = F.lit(self.kind).alias("kind"), F.lit(self.version).alias("rule")
        accepted = F.filter(
            matches(text, self.pattern), lambda m: m.value.rlike(self.accept)
        )
        return F.transform(
            accepted,
            lambda m: F.struct(
                m.start.alias("start"), m.end.alias("end"), *rule_fields
            ),
        )


# Long values assigned to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        accept=r"""^[^:=]*+[:=] *+["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}+"),
    SecretRule("hex", r"[0-9a-f]{16,}+"),
)

# The base rules, plus rules for credentials with a documented format.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{4,256}+@"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/=-]{20,}+", accept="[0-9]"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}+"
    ),
)


class BlobLedger:
    """Persistent record of the rule versions applied to each blob and their findings.

    A blob is a text keyed by its SHA-256. Each scan appends one row per processed blob in a single
    commit, so an interrupted scan can safely be rerun. The ledger stores only offsets, never the
    secrets themselves.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule")
        self.table = Table(spark, path, schema=LEDGER_SCHEMA, continuous=["blob"])
        self._rules = {rule.version: rule for rule in rules}

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Update the ledger from ``versions_df`` and return the secrets found in each row.

        ``versions_df`` has a ``text`` column and any metadata columns, such as path and commit.
        The result has the metadata columns, ``blob`` and ``secrets``: an array of ``start``,
        ``end`` (code points, end exclusive), ``kind`` and ``rule``, ordered by position. ``blob``
        and ``secrets`` overwrite input columns of the same names.

        Null text is treated as empty, and long texts are not truncated. Each input row produces one
        output row, including duplicates and rows with null metadata. Empty input produces empty
        output.
        """
        blob_hash = F.unhex(F.sha2(text_or_empty(), 256))
        metadata_df = checkpoint(
            versions_df.select(blob_hash.alias("blob"), _metadata_struct(versions_df))
        )
        blobs_df = versions_df.select(
            blob_hash.alias("blob"), text_or_empty().alias("text")
        )
        if (unscanned_df := self._unseen(blobs_df, metadata_df)) is not None:
            self.table.append(
                unscanned_df.select("blob", "rules", self._findings().alias("findings"))
            )

        joined_df = splittable_join(metadata_df, self._secrets(), ["blob"], "left")
        record = F.col("place").withField("blob", F.lower(F.hex("blob")))
        record = record.withField("secrets", F.coalesce("secrets", F.array()))
        return joined_df.select(record.alias("place")).select("place.*")

    def _unseen(self, blobs_df: DataFrame, metadata_df: DataFrame) -> DataFrame | None:
        """Return deduplicated blobs with their pending ``rules``, or None if all are up to date."""
        current_versions = F.lit(list(self._rules))
        if not self.table.exists:
            return blobs_df.dropDuplicates(["blob"]).withColumn(
                "rules", current_versions
            )

        applied_rules_df = (
            self.table.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("met"))
        )
        pending_df = checkpoint(
            metadata_df.select("blob")
            .distinct()
            .join(applied_rules_df, "blob", "left")
            .select(
                "blob",
                F.array_except(current_versions, F.coalesce("met", F.array())).alias(
                    "rules"
                ),
            )
            .filter(F.size("rules") > 0)
        )
        if pending_df.isEmpty():
            return None
        pending_keys_df = pending_df.select(F.xxhash64("blob").alias("wanted"))
        if fits_broadcast(pending_keys_df, MAX_BROADCAST_BYTES):
            # Increments are usually small: filter out already scanned texts before the shuffle.
            blobs_df = blobs_df.join(
                F.broadcast(pending_keys_df),
                F.xxhash64("blob") == F.col("wanted"),
                "semi",
            )
        return blobs_df.dropDuplicates(["blob"]).join(pending_df, "blob")

    def _findings(self) -> Column:
        def apply_if_pending(rule: SecretRule) -> Column:
            is_pending = F.array_contains("rules", rule.version)
            return F.when(is_pending, rule.findings(F.col("text"))).otherwise(F.array())

        return F.concat(*map(apply_if_pending, self._rules.values()))

    def _secrets(self) -> DataFrame:
        """Return the findings of the current rule versions for each blob that has findings."""
        current_findings = F.filter(
            "findings", lambda finding: finding.rule.isin(*self._rules)
        )
        return (
            self.table.read()
            .filter(F.size("findings") > 0)
            .groupBy("blob")
            .agg(
                F.sort_array(F.flatten(F.collect_list(current_findings))).alias(
                    "secrets"
                )
            )
        )


def _metadata_struct(versions_df: DataFrame) -> Column:
    escaped_names = (
        name.replace("`", "``") for name in versions_df.drop("text").columns
    )
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("place")
