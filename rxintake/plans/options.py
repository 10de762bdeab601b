"""Configuration options for a load run."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from rxintake.plans.tables import OUTPUTS, new_stamp


@dataclass(frozen=True)
class LoadOptions:
    """Options for a single load run.

    Attributes:
        stamp: The ``BatchDate`` of every row. Pass the same value to reproduce a run exactly.
        outputs: The outputs to write.
        infer_schema: Infer the schema from the valid messages, which always happens for an XSD
            with wildcards or groups. Costs two extra passes over the XML.
        legacy_fingerprint: Compute ``compoundsID`` column-wise, to match legacy tables.
        boxed_values: Store repeatable scalars as arrays of single-field structs, to match legacy
            tables.
        record_fields: Add the fields found in each batch's XML to its manifest. Costs one extra
            pass over the XML.
        audit_path: A Parquet table to which the run appends its audit records.
    """

    stamp: str = field(default_factory=new_stamp)
    outputs: Collection[str] = OUTPUTS
    infer_schema: bool = False
    legacy_fingerprint: bool = False
    boxed_values: bool = False
    record_fields: bool = False
    audit_path: str | None = None

    def __post_init__(self) -> None:
        if not set(self.outputs) <= set(OUTPUTS):
            raise ValueError(f"outputs must be among {OUTPUTS}")
        if self.audit_path and not self.writes_all:
            raise ValueError("only a load of all outputs can be audited")

    @property
    def writes_all(self) -> bool:
        return set(self.outputs) == set(OUTPUTS)

    @property
    def layout(self) -> dict[str, bool]:
        """The options that must be the same for all rows of a table."""
        return {
            "legacy_fingerprint": self.legacy_fingerprint,
            "boxed_values": self.boxed_values,
        }
