"""Cards that belong together because they were used from the same device and address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.components import linked_groups
from txnrisk.operators.schema import normalize_names
from txnrisk.sources import tables
from txnrisk.sources.tables import KEY, LABEL

CARD = "card1"
ADDRESS = "addr1"
# Device, operating system, browser and screen size.
DEVICE = ["DeviceInfo", "id_30", "id_31", "id_33"]


def link_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ring of every card, with the ring's labeled and fraudulent transactions and those still to be scored.

    Cards are linked by rows that agree in the whole device and the address,
    directly or through other cards, across labeled and unlabeled transactions.
    A ring is named by its smallest card.
    """
    uses = counts = None
    for which in tables.TRANSACTIONS:
        label = [LABEL] if which == "train" else []
        rows = tables.transactions(spark, data_dir, which, [CARD, ADDRESS, *label])
        devices = normalize_names(tables.read_table(spark, data_dir, tables.IDENTITIES[which])).select(KEY, *DEVICE).distinct()
        used = rows.select(KEY, CARD, ADDRESS).join(devices, KEY).select(CARD, *DEVICE, ADDRESS)
        own = rows.groupBy(CARD).agg(
            F.count(F.lit(1) if label else F.lit(None)).alias("n_labeled"), F.count_if(F.col(LABEL) == 1 if label else F.lit(False)).alias("n_fraud"),
            F.count(F.lit(None) if label else F.lit(1)).alias("n_unlabeled"))
        uses = used if uses is None else uses.unionByName(used)
        counts = own if counts is None else counts.unionByName(own)
    sums = [F.sum(c).alias(c) for c in ("n_labeled", "n_fraud", "n_unlabeled")]
    cards = (counts.groupBy(CARD).agg(*sums).join(linked_groups(uses, CARD, [*DEVICE, ADDRESS]), CARD, "left")
             .withColumn("ring", F.coalesce("group", CARD)))
    rings = cards.groupBy("ring").agg(F.count(F.lit(1)).alias("n_cards"), *sums)
    return cards.select(CARD, "ring").join(rings, "ring").select(CARD, "ring", *rings.columns[1:])
