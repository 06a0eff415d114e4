"""The 433-field scoring contract: field names, kinds and fill values.

A scoring request or uploaded row may carry any subset of these fields.  Each
field has a kind (``integer``, ``float`` or ``string``), a default used when a
JSON record omits it, and a fill used when an uploaded CSV lacks the column.
"""

from __future__ import annotations

from dataclasses import dataclass

INTEGER = "integer"
FLOAT = "float"
STRING = "string"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    record_default: object
    batch_fill: object

    @property
    def spark_type(self) -> str:
        return {INTEGER: "bigint", FLOAT: "double", STRING: "string"}[self.kind]


# Field kinds of the service's column order: base fields, then the numbered
# groups C1..C14, D1..D15, M1..M9, V1..V339, id_01..id_38, then device fields.
_BASE = [
    ("TransactionID", INTEGER), ("TransactionDT", INTEGER), ("TransactionAmt", FLOAT),
    ("ProductCD", STRING), ("card1", INTEGER), ("card2", FLOAT), ("card3", FLOAT),
    ("card4", STRING), ("card5", FLOAT), ("card6", STRING), ("addr1", FLOAT),
    ("addr2", FLOAT), ("dist1", FLOAT), ("dist2", FLOAT), ("P_emaildomain", STRING),
    ("R_emaildomain", STRING),
]
_DEVICE = [("DeviceType", STRING), ("DeviceInfo", STRING)]

# Name endings that make an absent CSV column a text fill rather than zero.
TEXT_FILL_SUFFIXES = ("CD", "Type", "Info", "domain")
# Fill for absent text columns of an upload, and default for absent JSON text fields.
BATCH_TEXT_FILL = "missing"
RECORD_TEXT_DEFAULT = "unknown"
# Match flags default to "F" in JSON records.
RECORD_FLAG_DEFAULT = "F"


def _record_default(name: str, kind: str) -> object:
    if kind == INTEGER:
        return 0
    if kind == FLOAT:
        return 0.0
    return RECORD_FLAG_DEFAULT if name.startswith("M") and name[1:].isdigit() else RECORD_TEXT_DEFAULT


def _batch_fill(name: str, kind: str) -> object:
    if name.endswith(TEXT_FILL_SUFFIXES):
        return BATCH_TEXT_FILL
    # The zero fill is cast to the field's own type, so text fields get "0".
    return "0" if kind == STRING else (0 if kind == INTEGER else 0.0)


def _build() -> list[Field]:
    spec = list(_BASE)
    spec += [(f"C{i}", FLOAT) for i in range(1, 15)]
    spec += [(f"D{i}", FLOAT) for i in range(1, 16)]
    spec += [(f"M{i}", STRING) for i in range(1, 10)]
    spec += [(f"V{i}", FLOAT) for i in range(1, 340)]
    spec += [(f"id_{i:02d}", FLOAT) for i in range(1, 39)]
    spec += _DEVICE
    return [Field(n, k, _record_default(n, k), _batch_fill(n, k)) for n, k in spec]


FIELDS: list[Field] = _build()
FIELD_NAMES: list[str] = [f.name for f in FIELDS]
BY_NAME: dict[str, Field] = {f.name: f for f in FIELDS}

assert len(FIELDS) == 433

# Identity fields that the delivered tables hold as text, while requests must send numbers.
TEXT_IDENTITY_FIELDS = ("id_12", "id_15", "id_16", "id_23", "id_27", "id_28", "id_29", "id_30", "id_31", "id_33", "id_34",
                        "id_35", "id_36", "id_37", "id_38")
REQUEST_TYPES: dict[str, str] = {f.name: f.spark_type for f in FIELDS}
TABLE_TYPES: dict[str, str] = REQUEST_TYPES | dict.fromkeys(TEXT_IDENTITY_FIELDS, "string")


def fields_frame(spark):
    """The contract as a small DataFrame (position, field, kind, record_default)."""
    rows = [(i, f.name, f.kind, None if f.record_default is None else str(f.record_default))
            for i, f in enumerate(FIELDS)]
    return spark.createDataFrame(rows, "position int, field string, kind string, record_default string")
