"""Field-level updates by id, with last-write-wins semantics for each field."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from tallyloom.functions.changes import (
    names_field,
    get_new_value,
    patch_validation_error,
    with_parsed_change,
)
from tallyloom.operators.joins import SaltedGroups
from tallyloom.schemas import PATCHABLE_FIELDS, RULE_FIELDS


@dataclass(frozen=True)
class PatchSpec:
    """The join key, ordering columns and patchable fields used to patch a table."""

    target_id: str
    time: str
    patch_id: str
    fields: tuple[str, ...]
    nullable: tuple[str, ...]

    def check(self, patches: DataFrame) -> DataFrame:
        """Deduplicate and validate patches, adding the parsed ``change`` and any error ``reason``."""
        parsed = with_parsed_change(patches.distinct(), self.fields, self.nullable)
        return parsed.withColumn("reason", patch_validation_error(self.fields))

    def rejected(self, checked_patches: DataFrame, targets: DataFrame) -> DataFrame:
        """Return the patches with an invalid body or an id that is not in ``targets``."""
        invalid = checked_patches.filter(col("reason").isNotNull())
        valid = checked_patches.filter(col("reason").isNull())
        by_target = SaltedGroups(valid, [self.target_id], [self.patch_id])
        unmatched = by_target.join_back(
            by_target.agg().join(targets, self.target_id, "left_anti")
        )
        return invalid.unionByName(
            unmatched.withColumn("reason", lit("not_found"))
        ).drop("change")

    def apply(
        self,
        df: DataFrame,
        checked_patches: DataFrame,
        already_applied: DataFrame | None = None,
    ) -> DataFrame:
        """Apply the valid patches and return all rows with a ``patches_applied`` count.

        Patches are merged into one per id before the join, so a frequently patched row causes no
        skew. Patches in ``already_applied`` are not reapplied, but they prevent older,
        late-arriving patches from overwriting their fields.
        """
        patches = checked_patches.filter(col("reason").isNull()).withColumn(
            "done", lit(False)
        )
        if already_applied is not None:
            history = already_applied.withColumn("done", lit(True))
            patches = patches.unionByName(history, allowMissingColumns=True)
        latest_changes = [
            max_by(
                when(~col("done"), col("change")[field]),
                when(names_field(field), struct(self.time, self.patch_id, "done")),
            ).alias(field)
            for field in self.fields
        ]
        merged_patches = patches.groupBy(self.target_id).agg(
            struct(*latest_changes).alias("change"),
            count_if(~col("done")).alias("patches_applied"),
        )
        updates = {
            field: when(names_field(field), get_new_value(field)).otherwise(col(field))
            for field in self.fields
        }
        joined = df.join(merged_patches, self.target_id, "left")
        return joined.withColumns(updates).fillna({"patches_applied": 0}).drop("change")


LEDGER_PATCH_SPEC = PatchSpec(
    "txn_id", "patched_at", "patch_id", PATCHABLE_FIELDS, PATCHABLE_FIELDS
)
RULE_PATCH_SPEC = PatchSpec(
    "rule_id",
    "requested_at",
    "request_id",
    RULE_FIELDS,
    nullable=("manual_subcategory",),
)
