"""What customers do next: whether they return, which brands they turn to, what they buy in turn."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.intermediate import keep
from tillroll.plans.history import purchase_day
from tillroll.schema import OTHER

# Earlier quarters from whose ends the chance of a return is learned.
QUARTERS = 4
# A purchase is one number: the value's number, then the day in this many bits.
DAY_BITS = 22


def predict_customer_return(purchases: DataFrame) -> DataFrame:
    """How likely each earlier customer buys again in the latest three months, and whether they did.

    The same question is asked at the ends of earlier quarters, where the answer is known. A logistic
    regression learns from there how the number of days with purchases and the time since the last one
    bear on a return. Nothing bought in the latest three months enters it. Without earlier quarters
    every probability is one half.
    """
    days = keep(purchases.where("USER_ID IS NOT NULL").select("USER_ID", purchase_day(purchases).alias("DAY")).distinct(), "customer-days")
    start = days.agg(F.add_months(F.trunc(F.max("DAY"), "month"), -2)).scalar()
    asked = days.withColumn("QUARTER", F.explode(F.sequence(F.lit(0), F.lit(QUARTERS)))).withColumn("CUT", F.add_months(start, -3 * F.col("QUARTER")))
    before = F.col("DAY") < F.col("CUT")
    history = asked.where(F.col("DAY") < F.add_months("CUT", 3)).groupBy("USER_ID", "QUARTER", "CUT").agg(
        F.count_if(before).alias("DAYS"), F.max(F.when(before, F.col("DAY"))).alias("LAST"), F.bool_or(~before).alias("RETURNED")
    ).where("DAYS > 0")
    history = history.withColumn("OFTEN", F.log("DAYS")).withColumn("AGO", F.log1p(F.datediff("CUT", "LAST") / 30))
    history = history.withColumn("label", F.col("RETURNED").cast("double"))
    history = keep(VectorAssembler(inputCols=["OFTEN", "AGO"], outputCol="features").transform(history), "customer-histories")
    past, now = history.where("QUARTER > 0"), history.where("QUARTER = 0")
    if past.isEmpty():
        return now.select("USER_ID", F.lit(0.5).alias("PROBABILITY"), "RETURNED")
    scored = LogisticRegression(regParam=1e-3).fit(past).transform(now)
    return scored.select("USER_ID", vector_to_array("probability")[1].alias("PROBABILITY"), "RETURNED")


def brand_switching(purchases: DataFrame, months: int = 6) -> DataFrame:
    """How many customers left one brand of a sub-category and took up another.

    ``purchases`` carry their age in ``DATE_DIFF``; those of the last ``months`` months are compared
    with all older ones. A brand was left if it was bought only then, taken up if only now. ``SHARE`` is
    the part of all earlier customers of ``FROM_BRAND``. Case and outer spaces of brands don't matter.
    """
    brand = F.nullif(F.upper(F.trim("BRAND")), F.lit(""))
    later = F.col("DATE_DIFF") <= months
    bought = purchases.select("USER_ID", "SUB_CATEGORY", brand.alias("BRAND"), later.alias("LATER")).where("USER_ID IS NOT NULL AND BRAND IS NOT NULL")
    bought = bought.groupBy("USER_ID", "SUB_CATEGORY", "BRAND").agg(F.bool_or("LATER").alias("NOW"), F.bool_or(~F.col("LATER")).alias("THEN"))
    bought = keep(bought, "brands-bought")
    left = bought.where("THEN AND NOT NOW").select("USER_ID", "SUB_CATEGORY", F.col("BRAND").alias("FROM_BRAND"))
    taken = bought.where("NOW AND NOT THEN").select("USER_ID", "SUB_CATEGORY", F.col("BRAND").alias("TO_BRAND"))
    switched = left.join(taken, ["USER_ID", "SUB_CATEGORY"]).groupBy("SUB_CATEGORY", "FROM_BRAND", "TO_BRAND").agg(F.count("*").alias("CUSTOMERS"))
    earlier = bought.where("THEN").groupBy("SUB_CATEGORY", F.col("BRAND").alias("FROM_BRAND")).agg(F.count("*").alias("EARLIER"))
    return switched.join(earlier, ["SUB_CATEGORY", "FROM_BRAND"]).select(
        "SUB_CATEGORY", "FROM_BRAND", "TO_BRAND", "CUSTOMERS", (F.col("CUSTOMERS") / F.col("EARLIER")).alias("SHARE"))


def _count_longer(batches: Iterator[pa.RecordBatch], sequences: list[tuple[int, ...]], values: int) -> Iterator[pa.RecordBatch]:
    """How many customers follow each of some sequences, given in order, and then each value.

    The first column holds a customer's purchases, each a value's number and a day. A sequence is
    followed from the earliest day of one value to the next later one, for all customers of a batch at
    once; a value can come after it if the customer's last day with that value is later.
    """
    total = np.zeros((len(sequences), values), np.int64)
    for batch in batches:
        bought = batch.column(0)
        customer = np.repeat(np.arange(len(bought)), np.diff(bought.offsets.to_numpy()))
        code = bought.flatten().to_numpy()
        value, day = code >> DAY_BITS, code & (1 << DAY_BITS) - 1
        last = np.full((values, len(bought)), -1, np.int32)
        np.maximum.at(last, (value, customer), day.astype(np.int32))
        moment = customer << DAY_BITS | day
        order = np.lexsort((moment, value))
        # Each value's moments end with one of a customer beyond the last, so that there is always a next.
        parts = np.split(moment[order], np.searchsorted(value[order], np.arange(1, values)))
        moments = [np.append(part, len(bought) << DAY_BITS) for part in parts]
        steps: list[tuple[int, np.ndarray]] = []
        for i, sequence in enumerate(sequences):
            shared = next((n for n, (step, _) in enumerate(steps) if step != sequence[n]), len(steps))
            del steps[shared:]
            for step in sequence[shared:]:
                if steps:
                    before = steps[-1][1]
                    later = moments[step][np.searchsorted(moments[step], before, side="right")]
                    reached = later[later >> DAY_BITS == before >> DAY_BITS]
                else:
                    reached = moments[step][:-1]
                    reached = reached[np.diff(reached >> DAY_BITS, prepend=-1) > 0]
                steps.append((step, reached))
            done = np.full(len(bought), 1 << DAY_BITS, np.int32)
            done[steps[-1][1] >> DAY_BITS] = steps[-1][1] & (1 << DAY_BITS) - 1
            total[i] += np.count_nonzero(last > done, axis=1)
    before, value = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(value), pa.array(total[before, value])], names=["before", "value", "n"])


def purchase_sequences(purchases: DataFrame, percent: int = 5) -> DataFrame:
    """Sub-categories that at least ``percent`` per cent of all customers buy one after another.

    Sequences grow by one value at a time, as any part of a frequent sequence is frequent. Tasks count
    them over whole purchase histories, so nothing is stored per customer and sequence. The frequent
    sequences themselves, which do not become more with more customers, are held by the driver.
    """
    spark = purchases.sparkSession
    named = purchases.where("USER_ID IS NOT NULL").select("USER_ID", "SUB_CATEGORY", purchase_day(purchases).alias("DAY"))
    named = named.where((F.col("SUB_CATEGORY") != OTHER) & (F.col("SUB_CATEGORY") != ""))
    days = keep(named.groupBy("USER_ID", "SUB_CATEGORY").agg(F.collect_set("DAY").alias("DAYS")), "days-bought")
    customers, start = days.agg(F.count_distinct("USER_ID"), F.min(F.array_min("DAYS"))).first()
    enough = lambda counts: counts.where(F.col("CUSTOMERS") * 100 >= percent * customers)

    firsts = enough(days.groupBy("SUB_CATEGORY").agg(F.count("*").alias("CUSTOMERS"))).orderBy("SUB_CATEGORY").collect()
    names = [row.SUB_CATEGORY for row in firsts]
    numbers = spark.createDataFrame(list(zip(names, range(len(names)))), "SUB_CATEGORY string, VALUE long")
    codes = F.transform("DAYS", lambda day: F.shiftleft("VALUE", DAY_BITS) + F.datediff(day, F.lit(start)))
    histories = days.join(F.broadcast(numbers), "SUB_CATEGORY").groupBy("USER_ID").agg(F.flatten(F.collect_list(codes)).alias("BOUGHT"))
    histories = keep(histories.select("BOUGHT"), "histories")

    frequent = {(i,): row.CUSTOMERS for i, row in enumerate(firsts)}
    found = []
    while frequent:
        known = sorted(frequent)
        counts = histories.mapInArrow(partial(_count_longer, sequences=known, values=len(names)), "before long, value long, n long")
        counts = enough(counts.groupBy("before", "value").agg(F.sum("n").alias("CUSTOMERS"))).collect()
        longer = {(*known[row.before], row.value): row.CUSTOMERS for row in counts}
        found += [("|".join(names[i] for i in s), len(s), n, n / frequent[s[:-1]]) for s, n in longer.items()]
        frequent = longer
    return spark.createDataFrame(found, "SEQUENCE string, STEPS int, CUSTOMERS long, CONFIDENCE double")
