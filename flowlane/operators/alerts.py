"""What a model's alerts say about traffic: by kind of attack, by source address and by incident."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlane.operators import cleaning
from flowlane.operators import network as N
from flowlane.sources.catalog import LABEL

#: Invisible characters that exporters leave in category names.
ZERO_WIDTH = "​‌‍⁠﻿"
#: Unicode white space, as a character class for regular expressions.
WHITE_SPACE = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def category_name(text: Column) -> Column:
    """A category in lower case, without invisible characters and outer white space; empty for null."""
    seen = F.regexp_replace(F.translate(text, ZERO_WIDTH, ""), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.coalesce(F.lower(seen), F.lit(""))


def detection_by_category(scored: DataFrame, flows: DataFrame, groups: Sequence[str], label: str = LABEL) -> DataFrame:
    """Per group, attack category and label: scored rows and how many are predicted attacks.

    ``scored`` has flow_id and prediction, ``flows`` flow_id and Attack.  Flows
    are reduced to one row per flow_id before the join, so copies of a flow
    never multiply a score; scores without a flow keep an empty category.
    """
    kinds = flows.groupBy("flow_id").agg(F.max(category_name(F.col("Attack"))).alias("category"))
    rows = scored.select("flow_id", *groups, label, "prediction").join(kinds, "flow_id", "left")
    counts = rows.groupBy(*groups, F.coalesce("category", F.lit("")).alias("category"), label).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == 1).alias("predicted_attack"))
    return counts.withColumn("attack_share", F.col("predicted_attack") / F.col("rows"))


def score_all_traffic(spark: SparkSession, raw: DataFrame, features: Sequence[str], model: N.FlowModel) -> DataFrame:
    """One narrow row per flow: its ends, start time, whether it could be scored, and the model's verdict.

    Labels are not read.  Rows are scored where they lie, and only the narrow
    result is shuffled to count re-sent copies once.
    """
    keys = ["flow_id", "dataset", "IPV4_SRC_ADDR", "IPV4_DST_ADDR", "FLOW_START_MILLISECONDS"]
    usable = cleaning.converts_to_finite(raw, features)
    rows = raw.select(*keys, usable.alias("scored"), *cleaning.feature_values(raw, features), F.lit(0).cast("tinyint").alias(LABEL))
    rows = N.score(spark, rows, model, [*keys, "scored"])
    verdict = F.struct("dataset", *keys[2:], "scored", "prob_attack", (F.col("scored") & (F.col("prediction") == 1)).alias("alert"))
    return rows.groupBy("flow_id").agg(F.max(verdict).alias("v")).select("flow_id", "v.*")


def alerts_by_source(flows: DataFrame) -> DataFrame:
    """Per dataset and source address: flows, those not scored, alerts, their distinct targets and their time span.

    Targets are grouped first, so that a source with very many flows is spread over tasks.
    """
    start = F.when(F.col("alert"), F.col("FLOW_START_MILLISECONDS"))
    per_target = flows.groupBy("dataset", "IPV4_SRC_ADDR", "IPV4_DST_ADDR").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(~F.col("scored")).alias("unscored_flows"), F.count_if("alert").alias("alerts"),
        F.min(start).alias("first"), F.max(start).alias("last"))
    return per_target.groupBy("dataset", "IPV4_SRC_ADDR").agg(
        F.sum("flows").alias("flows"), F.sum("unscored_flows").alias("unscored_flows"), F.sum("alerts").alias("alerts"),
        F.count_if((F.col("alerts") > 0) & F.col("IPV4_DST_ADDR").isNotNull()).alias("targets"),
        F.min("first").alias("first_alert_ms"), F.max("last").alias("last_alert_ms"))


def incidents(flows: DataFrame, gap_ms: int) -> DataFrame:
    """Flows of each dataset and source address grouped into incidents: a flow more than ``gap_ms`` after the last opens one.

    ``flows`` is what :func:`score_all_traffic` returns; flows without a start
    time are left out.  Flows that start in the same stretch of ``gap_ms``
    always share an incident, so they are counted together first, and only
    these counts, few even for the busiest source, are put in order.
    """
    source, start = ["dataset", "IPV4_SRC_ADDR"], F.col("FLOW_START_MILLISECONDS")
    stretch = start - F.pmod(start, F.lit(gap_ms + 1))
    counts = flows.where(start.isNotNull()).groupBy(*source, stretch.alias("stretch")).agg(
        F.min(start).alias("first"), F.max(start).alias("last"), F.count(F.lit(1)).alias("flows"),
        F.count_if(~F.col("scored")).alias("unscored"), F.count_if("alert").alias("flagged"),
        F.min(F.when(F.col("alert"), start)).alias("noticed"))
    in_order = Window.partitionBy(*source).orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    numbered = counts.withColumn("opens", opens.cast("int")).withColumn("incident", F.sum("opens").over(in_order))
    return numbered.groupBy(*source, "incident").agg(
        F.min("first").alias("start_ms"), F.max("last").alias("last_ms"), F.sum("flows").alias("flows"),
        F.sum("unscored").alias("unscored_flows"), F.sum("flagged").alias("flagged_flows"),
        (F.min("noticed") - F.min("first")).alias("delay_ms")).drop("incident")
