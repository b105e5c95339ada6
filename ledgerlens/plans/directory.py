"""What a taxpayer lookup shows: one row per taxpayer, without names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.ids import pseudonym
from ledgerlens.functions.ratios import money_sum
from ledgerlens.operators.lookup import lookup_district
from ledgerlens.operators.ordering import number_rows


def taxpayer_directory(ledger: DataFrame, balances: DataFrame, assignments: DataFrame, districts: DataFrame,
                       labels=K.DEBT_STATUS_LABELS, key=None) -> DataFrame:
    """District, sector, regime, tenure, debt status and amount paid of every taxpayer of the two extracts.

    The district is the one on most of a taxpayer's rows (ties: the smaller code).  ``assignments`` has one row per
    raw id (see ``latest_assignments``).  Taxpayers are numbered like the shared sorted map; with a ``key``
    the raw ids that numbering stores are encrypted.
    """
    nothing = F.lit(0).cast("decimal(18,2)")
    rows = (ledger.select("JSHSHIR", "NS11_CODE", "NAC", "UPL", nothing.alias("QARZ_SALDO"))
            .unionByName(balances.select("JSHSHIR", "NS11_CODE", nothing.alias("NAC"), nothing.alias("UPL"), "QARZ_SALDO")))
    amounts = {"accrued": "NAC", "paid": "UPL", "debt": "QARZ_SALDO"}
    places = (rows.where(F.col("JSHSHIR").isNotNull()).groupBy(F.col("JSHSHIR").alias("raw_id"), "NS11_CODE")
              .agg(F.count("*").alias("rows"), *[money_sum(c).alias(name) for name, c in amounts.items()]))
    main = F.when(F.col("NS11_CODE").isNotNull(), F.struct("rows", (-F.col("NS11_CODE")).alias("code")))
    people = places.groupBy("raw_id").agg((-F.max(main).code).alias("NS11_CODE"), *[money_sum(c).alias(c) for c in amounts])
    numbered = number_rows(people, ["raw_id"], sealed="raw_id", key=key)
    known = numbered.join(assignments.withColumnRenamed("JSHSHIR", "raw_id"), "raw_id", "left")
    # Compared as whole amounts, so that a share of exactly 10 or 30 % is never rounded to the other side.
    debt, accrued = F.col("debt"), F.col("accrued")
    status = (F.when(debt <= 0, labels[0]).when((accrued <= 0) | (10 * debt > 3 * accrued), labels[3])
              .when(10 * debt >= accrued, labels[2]).otherwise(labels[1]))
    return lookup_district(known, districts).select(
        pseudonym("seq").alias("JSHSHIR"), "DISTRICT_NAME", "SECTOR_NAME", "REGIME_NAME", "YTT_AGE",
        status.alias("DEBT_STATUS"), "paid")
