"""Profiles, group reports, chart data and lookups over the passenger feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import text
from keelson.operators import binning, folds, groups, profile
from keelson.operators.scale import fitted_row, fitted_value
from keelson.plans.passenger_encoding import ORDINAL_FEATURES, ordinal_table
from keelson.plans.sql import PASSENGERS_CTE, SURNAME, TITLE
from keelson.sources.manifests import all_passengers, read_table, test_passengers, train_passengers


def _train():
    return F.col("split") == F.lit("train")


# -- per title and class -----------------------------------------------------

def survival_by_title_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival and age statistics per (title, class) of training passengers."""
    df = train_passengers(spark, data_dir).withColumn("title", text.name_title("Name"))
    g = df.groupBy("title", "Pclass").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.sum("Survived").cast("long").alias("survivors"),
        F.count_if(F.col("Age").isNull()).alias("missing_age"),
        F.avg("Age").alias("mean_age"))
    # The grouped table has one row per (title, class): a whole-table window is small.
    whole = Window.partitionBy()
    filled = (F.sum(F.col("mean_age") * F.col("passengers")).over(whole)
              / F.sum(F.when(F.col("mean_age").isNotNull(), F.col("passengers"))).over(whole))
    return g.select("title", "Pclass", "passengers", "survivors",
                    (F.col("survivors") / F.col("passengers")).alias("survival_rate"),
                    "missing_age", "mean_age", filled.alias("filled_mean_age"))


SURVIVAL_BY_TITLE_CLASS_SQL = f"""
WITH {PASSENGERS_CTE},
g AS (
  SELECT {TITLE} AS title, Pclass, count(*) AS passengers, CAST(sum(Survived) AS BIGINT) AS survivors,
         count(*) FILTER (WHERE Age IS NULL) AS missing_age, avg(Age) AS mean_age
  FROM tr GROUP BY ALL
)
SELECT title, Pclass, passengers, survivors, survivors / passengers AS survival_rate, missing_age,
       mean_age, sum(mean_age * passengers) OVER () / sum(passengers) FILTER (WHERE mean_age IS NOT NULL) OVER ()
         AS filled_mean_age
FROM g
"""


# -- column profiles ---------------------------------------------------------

PROFILE_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean, median, extremes and population std per split and column."""
    df = all_passengers(spark, data_dir)
    long = profile.unpivot(df, ["split"], [(c, F.col(c).cast("double")) for c in PROFILE_COLUMNS])
    long = long.where(~((F.col("column") == "Survived") & ~_train()))
    v = F.col("value")
    stats = long.groupBy("split", "column").agg(
        F.count(F.lit(1)).alias("rows"), F.count(v).alias("non_null"), F.avg(v).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.stddev_pop(v).alias("std_pop"))
    medians = profile.exact_quantiles(long, ["split", "column"], "value", {"median": 0.5}).drop("n")
    return stats.join(medians, ["split", "column"], "left").select(
        "split", "column", "rows", "non_null", "mean", "median", "min", "max", "std_pop")


COLUMN_PROFILE_SQL = f"""
WITH {PASSENGERS_CTE},
l AS (
  SELECT split, 'Survived' AS "column", CAST(Survived AS DOUBLE) AS v FROM p
  UNION ALL SELECT split, 'Pclass', CAST(Pclass AS DOUBLE) FROM p
  UNION ALL SELECT split, 'Age', Age FROM p
  UNION ALL SELECT split, 'SibSp', CAST(SibSp AS DOUBLE) FROM p
  UNION ALL SELECT split, 'Parch', CAST(Parch AS DOUBLE) FROM p
  UNION ALL SELECT split, 'Fare', Fare FROM p
)
SELECT split, "column", count(*) AS rows, count(v) AS non_null, avg(v) AS mean, median(v) AS median,
       min(v) AS min, max(v) AS max, stddev_pop(v) AS std_pop
FROM l WHERE NOT ("column" = 'Survived' AND split = 'test') GROUP BY ALL
"""


def _category_columns() -> list[tuple[str, Column]]:
    return [("Pclass", F.col("Pclass").cast("string")), ("Sex", F.col("Sex")),
            ("Embarked", F.col("Embarked")), ("Ticket", F.col("Ticket")), ("Cabin", F.col("Cabin")),
            ("title", text.name_title("Name"))]


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values, nulls and shared values per column and split."""
    long = profile.unpivot(all_passengers(spark, data_dir), ["split"], _category_columns())
    train, v = _train(), F.col("value")
    nulls = long.groupBy("column").agg(
        F.count_if(v.isNull() & train).alias("n_train"), F.count_if(v.isNull() & ~train).alias("n_test"),
        F.count_if(v.isNull()).alias("n_all"))
    per_value = long.where(v.isNotNull()).groupBy("column", "value").agg(
        F.max(train.cast("int")).alias("t"), F.max((~train).cast("int")).alias("s"))
    dist = per_value.groupBy("column").agg(
        F.count_if(F.col("t") == 1).alias("d_train"), F.count_if(F.col("s") == 1).alias("d_test"),
        F.count(F.lit(1)).alias("d_all"), F.count_if((F.col("t") == 1) & (F.col("s") == 1)).alias("shared"))
    both = nulls.join(dist, "column", "left").fillna(0, ["d_train", "d_test", "d_all", "shared"])
    rows = F.array(*[F.struct(F.lit(s).alias("split"), F.col(f"d_{s}").alias("distinct"),
                              F.col(f"n_{s}").alias("nulls")) for s in ["train", "test", "all"]])
    return both.select("column", "shared", F.inline(rows)).select(
        "split", "column", "distinct", "nulls", "shared")


DISTINCT_VALUES_SQL = f"""
WITH {PASSENGERS_CTE},
l AS (
  SELECT split, 'Pclass' AS "column", CAST(Pclass AS VARCHAR) AS v FROM p
  UNION ALL SELECT split, 'Sex', Sex FROM p
  UNION ALL SELECT split, 'Embarked', Embarked FROM p
  UNION ALL SELECT split, 'Ticket', Ticket FROM p
  UNION ALL SELECT split, 'Cabin', Cabin FROM p
  UNION ALL SELECT split, 'title', {TITLE} FROM p
),
s AS (
  SELECT "column", count(*) AS shared FROM (
    SELECT "column", v FROM l WHERE v IS NOT NULL GROUP BY ALL
    HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0)
  GROUP BY ALL
),
x AS (
  SELECT split, "column", count(DISTINCT v) AS "distinct", count(*) FILTER (WHERE v IS NULL) AS nulls
  FROM l GROUP BY ALL
  UNION ALL
  SELECT 'all', "column", count(DISTINCT v), count(*) FILTER (WHERE v IS NULL) FROM l GROUP BY ALL
)
SELECT split, "column", "distinct", nulls, coalesce(shared, 0) AS shared FROM x LEFT JOIN s USING ("column")
"""


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of each value of the categorical training columns."""
    df = train_passengers(spark, data_dir)
    cols = [("Sex", F.col("Sex")), ("Embarked", F.col("Embarked")),
            ("Pclass", F.col("Pclass").cast("string")), ("title", text.name_title("Name"))]
    long = profile.unpivot(df, [], cols).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    by_col = Window.partitionBy("column")
    return counts.select(
        "column", "value", "count", (F.col("count") / F.sum("count").over(by_col)).alias("share"),
        F.row_number().over(by_col.orderBy(F.desc("count"), F.asc("value"))).cast("int").alias("rank"))


VALUE_FREQUENCIES_SQL = f"""
WITH {PASSENGERS_CTE},
l AS (
  SELECT 'Sex' AS "column", Sex AS value FROM tr
  UNION ALL SELECT 'Embarked', Embarked FROM tr
  UNION ALL SELECT 'Pclass', CAST(Pclass AS VARCHAR) FROM tr
  UNION ALL SELECT 'title', {TITLE} FROM tr
),
c AS (SELECT "column", value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, count, count / sum(count) OVER (PARTITION BY "column") AS share,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INT) AS rank
FROM c
"""


def survival_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per (sex, class, port) of training passengers."""
    df = train_passengers(spark, data_dir).where(F.col("Embarked").isNotNull())
    return df.groupBy("Sex", "Pclass", "Embarked").agg(
        F.count(F.lit(1)).alias("passengers"), F.sum("Survived").cast("long").alias("survivors")
    ).withColumn("survival_rate", F.col("survivors") / F.col("passengers"))


SURVIVAL_RATE_BY_GROUP_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT Sex, Pclass, Embarked, count(*) AS passengers, CAST(sum(Survived) AS BIGINT) AS survivors,
       sum(Survived) / count(*) AS survival_rate
FROM tr WHERE Embarked IS NOT NULL GROUP BY ALL
"""


def shared_cabins(spark: SparkSession, data_dir: str, min_passengers: int = 2) -> DataFrame:
    """Cabins held by several passengers, with occupancy and training survival."""
    df = all_passengers(spark, data_dir).where(F.col("Cabin").isNotNull())
    train = _train()
    return df.groupBy("Cabin").agg(
        F.count(F.lit(1)).alias("passengers"), F.count_if(train).alias("train_passengers"),
        F.coalesce(F.sum(F.when(train, F.col("Survived"))), F.lit(0)).cast("long").alias("survivors"),
        F.count_distinct("Pclass").alias("classes"),
    ).where(F.col("passengers") >= min_passengers)


SHARED_CABINS_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT Cabin, count(*) AS passengers, count(*) FILTER (WHERE split = 'train') AS train_passengers,
       CAST(coalesce(sum(Survived) FILTER (WHERE split = 'train'), 0) AS BIGINT) AS survivors,
       count(DISTINCT Pclass) AS classes
FROM p WHERE Cabin IS NOT NULL GROUP BY Cabin HAVING count(*) >= 2
"""


# -- fare quintiles ----------------------------------------------------------

def _fare_quintiles(df: DataFrame):
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    edges_df = binning.quantile_edges(df, "Fare", probs)
    bins = edges_df.select(F.posexplode(F.slice("edges", 1, F.greatest(F.size("edges") - 1, F.lit(1))))
                           .alias("bin", "lo"), "edges") \
        .select(F.col("bin").cast("int"), "lo", F.get(F.col("edges"), F.col("bin") + 1).alias("hi"))
    idx = binning.bin_index(F.col("Fare"), fitted_value(edges_df), len(probs))
    return bins, df.where(F.col("Fare").isNotNull()).withColumn("bin", idx)


def fare_quantile_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate and count per training fare quintile, empty bins kept."""
    bins, binned = _fare_quintiles(train_passengers(spark, data_dir))
    stats = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("passengers"),
                                      F.avg("Survived").alias("survival_rate"))
    return bins.join(stats, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("passengers", F.lit(0)).alias("passengers"), "survival_rate")


_QUINTILE_SQL = f"""
WITH {PASSENGERS_CTE},
e AS (SELECT list_sort(list_distinct(quantile_cont(Fare, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
      FROM tr WHERE Fare IS NOT NULL),
bins AS (SELECT CAST(i - 1 AS INT) AS bin, edges[i] AS lo, edges[i + 1] AS hi
         FROM e, range(1, greatest(len(edges) - 1, 1) + 1) r(i)),
b AS (SELECT tr.*, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < Fare)) AS INT) AS bin
      FROM tr, e WHERE Fare IS NOT NULL AND Fare >= edges[1] AND Fare <= edges[-1])
"""

FARE_QUANTILE_SURVIVAL_SQL = _QUINTILE_SQL + """
SELECT bin, lo, hi, count(b.PassengerId) AS passengers, avg(b.Survived) AS survival_rate
FROM bins LEFT JOIN b USING (bin) GROUP BY ALL
"""


def fare_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled fare quintile by class counts of training passengers."""
    bins, binned = _fare_quintiles(train_passengers(spark, data_dir))
    stats = binned.groupBy("bin").agg(*[F.count_if(F.col("Pclass") == c).alias(f"class_{c}")
                                        for c in (1, 2, 3)])
    out = bins.join(stats, "bin", "left")
    return out.select("bin", "lo", "hi", *[F.coalesce(F.col(f"class_{c}"), F.lit(0)).alias(f"class_{c}")
                                           for c in (1, 2, 3)])


FARE_CLASS_CROSSTAB_SQL = _QUINTILE_SQL + """
SELECT bin, lo, hi, count(*) FILTER (WHERE b.Pclass = 1) AS class_1,
       count(*) FILTER (WHERE b.Pclass = 2) AS class_2, count(*) FILTER (WHERE b.Pclass = 3) AS class_3
FROM bins LEFT JOIN b USING (bin) GROUP BY ALL
"""


def title_class_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training passengers per title (rows) and class (columns); empty cells null."""
    df = train_passengers(spark, data_dir).withColumn("title", text.name_title("Name")) \
        .where(F.col("title").isNotNull())
    return df.groupBy("title").agg(
        *[F.nullif(F.count_if(F.col("Pclass") == c), F.lit(0)).alias(f"class_{c}") for c in (1, 2, 3)],
        F.count(F.lit(1)).alias("total"))


TITLE_CLASS_PIVOT_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT {TITLE} AS title,
       NULLIF(count(*) FILTER (WHERE Pclass = 1), 0) AS class_1,
       NULLIF(count(*) FILTER (WHERE Pclass = 2), 0) AS class_2,
       NULLIF(count(*) FILTER (WHERE Pclass = 3), 0) AS class_3, count(*) AS total
FROM tr WHERE {TITLE} IS NOT NULL GROUP BY ALL
"""


# -- correlation -------------------------------------------------------------

def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric training columns."""
    return profile.correlation_long(train_passengers(spark, data_dir), PROFILE_COLUMNS)


def _pair_sql(cols):
    parts = []
    for a in cols:
        for b in cols:
            r = (f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 THEN 1.0 END" if a == b else
                 f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN corr({b}, {a}) END")
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, regr_count({b}, {a}) AS n, {r} AS r FROM tr")
    return "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = f"""
WITH {PASSENGERS_CTE}
{_pair_sql(PROFILE_COLUMNS)}
"""


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each ordinal feature with survival, banded by strength."""
    df = ordinal_table(all_passengers(spark, data_dir)).where(_train())
    y = F.col("Survived").cast("double")
    wide = df.agg(*[profile.pearson(F.col(f).cast("double"), y).alias(f) for f in ORDINAL_FEATURES])
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r"))
                                           for f in ORDINAL_FEATURES])))
    a = F.abs(F.col("r"))
    strength = (F.when(a >= 0.7, "strong").when(a >= 0.4, "considerable").when(a >= 0.2, "slight")
                .when(a.isNotNull(), "none"))
    direction = F.when(F.col("r") > 0, "positive").when(F.col("r") < 0, "negative")
    return long.select("feature", "r", strength.alias("strength"), direction.alias("direction"))


def survival_rate_interval(spark: SparkSession, data_dir: str, by: tuple = ("Sex",)) -> DataFrame:
    """Survival rate per group with a 95% normal interval."""
    return profile.rate_interval(train_passengers(spark, data_dir), list(by), "Survived")


SURVIVAL_RATE_INTERVAL_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT Sex, count(*) AS n, avg(Survived) AS rate,
       CASE WHEN count(*) >= 2 THEN avg(Survived) - 1.96 * stddev_samp(Survived) / sqrt(count(*)) END AS lo,
       CASE WHEN count(*) >= 2 THEN avg(Survived) + 1.96 * stddev_samp(Survived) / sqrt(count(*)) END AS hi
FROM tr GROUP BY Sex
"""


def fare_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of fare per class."""
    return profile.box_summary(train_passengers(spark, data_dir), ["Pclass"], "Fare")


FARE_BOX_SUMMARY_SQL = f"""
WITH {PASSENGERS_CTE},
q AS (SELECT Pclass, count(*) AS n, quantile_cont(Fare, 0.25) AS q1, quantile_cont(Fare, 0.5) AS median,
             quantile_cont(Fare, 0.75) AS q3 FROM tr WHERE Fare IS NOT NULL GROUP BY Pclass),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(Fare) FROM tr t WHERE t.Pclass = q.Pclass AND Fare >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             (SELECT max(Fare) FROM tr t WHERE t.Pclass = q.Pclass AND Fare <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM q)
SELECT Pclass, n, q1, median, q3, iqr, whisker_lo, whisker_hi,
       (SELECT count(*) FROM tr t WHERE t.Pclass = w.Pclass AND t.Fare IS NOT NULL
          AND (t.Fare < whisker_lo OR t.Fare > whisker_hi)) AS outliers
FROM w
"""


PAIR_FEATURES = ["Age", "Fare", "SibSp", "Parch"]


def pair_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per-outcome counts of each feature and feature pair over equal-width bins."""
    df = train_passengers(spark, data_dir)
    aggs = []
    for f in PAIR_FEATURES:
        aggs += [F.min(F.col(f).cast("double")).alias(f"{f}_lo"), F.max(F.col(f).cast("double")).alias(f"{f}_hi")]
    s = fitted_row(df.agg(*aggs))
    binned = {}
    for f in PAIR_FEATURES:
        lo, hi = s[f"{f}_lo"], s[f"{f}_hi"]
        v = F.col(f).cast("double")
        idx = F.lit(0)
        for i in range(1, bins):
            idx = idx + F.when(lo + F.lit(i) * ((hi - lo) / bins) < v, 1).otherwise(0)
        binned[f"__b_{f}"] = F.when(v.isNotNull(), idx)
    df = df.withColumns(binned)
    pairs = [(a, b) for i, a in enumerate(PAIR_FEATURES) for b in PAIR_FEATURES[i:]]
    arr = F.array(*[F.struct(F.lit(a).alias("fa"), F.col(f"__b_{a}").cast("int").alias("ba"),
                             F.lit(b).alias("fb"), F.col(f"__b_{b}").cast("int").alias("bb")) for a, b in pairs])
    long = df.select("Survived", F.inline(arr)).where(F.col("ba").isNotNull() & F.col("bb").isNotNull())
    return long.groupBy("Survived", "fa", "ba", "fb", "bb").agg(F.count(F.lit(1)).alias("count"))


def _pair_hist_sql():
    binexpr = {f: (f"CASE WHEN {f} IS NOT NULL THEN "
                   + " + ".join(f"CAST({f}_lo + {i} * (({f}_hi - {f}_lo) / 10) < {f} AS INT)" for i in range(1, 10))
                   + " END") for f in PAIR_FEATURES}
    stats = ", ".join(f"min({f}) AS {f}_lo, max({f}) AS {f}_hi" for f in PAIR_FEATURES)
    sel = ", ".join(f"CAST({binexpr[f]} AS INT) AS b_{f}" for f in PAIR_FEATURES)
    unions = []
    for i, a in enumerate(PAIR_FEATURES):
        for b in PAIR_FEATURES[i:]:
            unions.append(f"SELECT Survived, '{a}' AS fa, b_{a} AS ba, '{b}' AS fb, b_{b} AS bb FROM x "
                          f"WHERE b_{a} IS NOT NULL AND b_{b} IS NOT NULL")
    return (f"WITH {PASSENGERS_CTE},\ns AS (SELECT {stats} FROM tr),\n"
            f"x AS (SELECT Survived, {sel} FROM tr, s),\nl AS ({' UNION ALL '.join(unions)})\n"
            "SELECT Survived, fa, ba, fb, bb, count(*) AS count FROM l GROUP BY ALL")


PAIR_HISTOGRAMS_SQL = _pair_hist_sql()


# -- per-passenger lookups ---------------------------------------------------

def class_mean_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training passenger's class mean fare and fare relative to it."""
    df = train_passengers(spark, data_dir)
    means = df.groupBy("Pclass").agg(F.avg("Fare").alias("class_mean_fare"))
    out = groups.null_safe_join(df, means, ["Pclass"], "left")
    ratio = F.when(F.col("class_mean_fare") != 0, F.col("Fare") / F.col("class_mean_fare"))
    return out.select("PassengerId", "Pclass", "Fare", "class_mean_fare", ratio.alias("fare_ratio"))


CLASS_MEAN_FARE_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, Pclass, Fare, avg(Fare) OVER (PARTITION BY Pclass) AS class_mean_fare,
       CASE WHEN avg(Fare) OVER (PARTITION BY Pclass) <> 0
            THEN Fare / avg(Fare) OVER (PARTITION BY Pclass) END AS fare_ratio
FROM tr
"""


def repeated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers whose ticket is held by another passenger, with the holders."""
    df = groups.attach_group_size(all_passengers(spark, data_dir), ["Ticket"], "holders")
    return df.where(F.col("holders") >= 2).select("PassengerId", "split", "Ticket", "holders")


REPEATED_TICKETS_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT * FROM (SELECT PassengerId, split, Ticket, count(*) OVER (PARTITION BY Ticket) AS holders FROM p
               WHERE Ticket IS NOT NULL)
WHERE holders >= 2
"""


def first_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative passenger (smallest id) per ticket."""
    return groups.first_per_key(all_passengers(spark, data_dir), ["Ticket"], "PassengerId",
                                ["split", "Pclass", "Fare", "Embarked"])


FIRST_PER_TICKET_SQL = f"""
WITH {PASSENGERS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY Ticket ORDER BY PassengerId) AS rn,
             count(*) OVER (PARTITION BY Ticket) AS holders FROM p)
SELECT Ticket, PassengerId, split, Pclass, Fare, Embarked, holders FROM r WHERE rn = 1
"""


def top_fares(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n highest-fare training passengers (ties by id)."""
    df = train_passengers(spark, data_dir).where(F.col("Fare").isNotNull())
    top = df.orderBy(F.desc("Fare"), F.asc("PassengerId")).limit(n)
    pos = F.row_number().over(Window.orderBy(F.desc("Fare"), F.asc("PassengerId"))).cast("int")
    return top.select(pos.alias("position"), "PassengerId", "Name", "Pclass", "Fare", "Survived")


TOP_FARES_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY Fare DESC, PassengerId) AS INT) AS position, PassengerId, Name,
       Pclass, Fare, Survived
FROM tr WHERE Fare IS NOT NULL ORDER BY Fare DESC, PassengerId LIMIT 5
"""


def _surname_counts(df: DataFrame) -> DataFrame:
    train = _train()
    return df.withColumn("surname", text.last_name("Name")).groupBy("surname").agg(
        F.count(F.lit(1)).alias("passengers"), F.count_if(train).alias("train_passengers"),
        F.coalesce(F.sum(F.when(train, F.col("Survived"))), F.lit(0)).cast("long").alias("survivors"))


def most_common_surnames(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent surnames over both feeds, with training survival."""
    counts = _surname_counts(all_passengers(spark, data_dir))
    order = [F.desc("passengers"), F.asc("surname")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "surname", "passengers", "train_passengers", "survivors")


MOST_COMMON_SURNAMES_SQL = f"""
WITH {PASSENGERS_CTE},
c AS (SELECT {SURNAME} AS surname, count(*) AS passengers,
             count(*) FILTER (WHERE split = 'train') AS train_passengers,
             CAST(coalesce(sum(Survived) FILTER (WHERE split = 'train'), 0) AS BIGINT) AS survivors
      FROM p GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY passengers DESC, surname) AS INT) AS position, surname,
       passengers, train_passengers, survivors
FROM c ORDER BY passengers DESC, surname LIMIT 10
"""


def _with_surname_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = all_passengers(spark, data_dir).withColumn("surname", text.last_name("Name"))
    return groups.attach_group_size(df, ["surname"], "surname_count")


def frequent_surname_passengers(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Passengers whose surname is held by at least ``min_count`` passengers."""
    df = _with_surname_count(spark, data_dir)
    return df.where(F.col("surname_count") >= min_count) \
        .select("PassengerId", "split", "surname", "surname_count")


def rare_surname_passengers(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Passengers whose surname is held by fewer than ``min_count`` passengers."""
    df = _with_surname_count(spark, data_dir)
    return df.where(~(F.coalesce(F.col("surname_count"), F.lit(0)) >= min_count)) \
        .select("PassengerId", "split", "surname", "surname_count")


_SURNAME_COUNT_SQL = f"""
WITH {PASSENGERS_CTE},
s AS (SELECT PassengerId, split, {SURNAME} AS surname, count(*) OVER (PARTITION BY {SURNAME}) AS surname_count
      FROM p)
"""
FREQUENT_SURNAME_PASSENGERS_SQL = _SURNAME_COUNT_SQL + "SELECT * FROM s WHERE surname_count >= 3"
RARE_SURNAME_PASSENGERS_SQL = _SURNAME_COUNT_SQL + "SELECT * FROM s WHERE surname_count < 3"


def name_pattern_search(spark: SparkSession, data_dir: str, pattern: str = '"',
                        anchored: bool = False) -> DataFrame:
    """Passengers whose name matches a regular expression (optionally at its start)."""
    regex = f"^(?:{pattern})" if anchored else pattern
    df = all_passengers(spark, data_dir)
    return df.where(F.col("Name").rlike(regex)).select("PassengerId", "split", "Name")


NAME_PATTERN_SEARCH_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, split, Name FROM p WHERE regexp_matches(Name, '"')
"""


def default_filter() -> Column:
    """Women of classes 1 and 2 with unknown age, boarded at C, Q or unknown port."""
    return ((F.col("Sex") == "female") & F.col("Pclass").isin(1, 2) & F.col("Age").isNull()
            & (F.col("Embarked").isin("C", "Q") | F.col("Embarked").isNull()))


def passenger_filter(spark: SparkSession, data_dir: str, condition: Column | str | None = None) -> DataFrame:
    """Passengers meeting a combined condition (a Column or SQL text)."""
    cond = default_filter() if condition is None else (
        F.expr(condition) if isinstance(condition, str) else condition)
    df = all_passengers(spark, data_dir)
    return df.where(F.coalesce(cond, F.lit(False))).select("PassengerId", "split", "Pclass", "Sex",
                                                           "Embarked", "Fare")


PASSENGER_FILTER_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, split, Pclass, Sex, Embarked, Fare FROM p
WHERE coalesce(Sex = 'female' AND Pclass IN (1, 2) AND Age IS NULL
               AND (Embarked IN ('C', 'Q') OR Embarked IS NULL), false)
"""


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k folds per class by id order, sizes within one of each other."""
    df = train_passengers(spark, data_dir).select("PassengerId", "Survived")
    return folds.stratified_fold(df, "Survived", "PassengerId", k).select("PassengerId", "Survived", "fold")


STRATIFIED_FOLDS_SQL = f"""
WITH {PASSENGERS_CTE},
r AS (SELECT PassengerId, Survived, row_number() OVER (PARTITION BY Survived ORDER BY PassengerId) - 1 AS rk,
             count(*) OVER (PARTITION BY Survived) AS n FROM tr),
q AS (SELECT *, n // 10 AS qq, n % 10 AS rem FROM r)
SELECT PassengerId, Survived,
       CAST(CASE WHEN rk < (qq + 1) * rem THEN rk // (qq + 1)
                 ELSE rem + (rk - (qq + 1) * rem) // qq END AS INT) AS fold
FROM q
"""


def test_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passengers with their baseline prediction (null where not covered)."""
    base = read_table(spark, data_dir, "baseline_predictions").groupBy("PassengerId") \
        .agg(F.min("Survived").alias("baseline"))
    return test_passengers(spark, data_dir).join(base, "PassengerId", "left") \
        .select("PassengerId", "Pclass", "Sex", "Fare", "baseline")


TEST_WITH_BASELINE_SQL = f"""
WITH {PASSENGERS_CTE},
b AS (SELECT PassengerId, min(Survived) AS baseline FROM baseline_predictions GROUP BY ALL)
SELECT PassengerId, Pclass, Sex, Fare, baseline FROM te LEFT JOIN b USING (PassengerId)
"""


# -- approximate aggregates --------------------------------------------------

def approx_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Fare quartiles per class from a mergeable sketch (rank error 1/accuracy)."""
    probs = [0.25, 0.5, 0.75]
    df = train_passengers(spark, data_dir).where(F.col("Fare").isNotNull())
    g = df.groupBy("Pclass").agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx("Fare", probs, accuracy).alias("__q"))
    arr = F.array(*[F.struct(F.lit(p).alias("q"), F.col("__q")[i].alias("fare")) for i, p in enumerate(probs)])
    return g.select("Pclass", "n", F.inline(arr)).select("Pclass", "q", "n", "fare")


def approx_distinct_surnames(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct surnames per split and overall, from HyperLogLog++ sketches."""
    df = all_passengers(spark, data_dir).withColumn("surname", text.last_name("Name"))
    g = df.rollup("split").agg(F.count(F.lit(1)).alias("passengers"),
                               F.approx_count_distinct("surname", rsd).cast("double").alias("surnames"),
                               F.grouping("split").alias("__g"))
    return g.select(F.when(F.col("__g") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
                    "passengers", "surnames")
