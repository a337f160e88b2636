"""Encoded, binned and scaled passenger columns, and the ordinal model table.

Learned statistics (edges, vocabularies, means, deviations) come from distinct
training passengers unless stated otherwise, and are applied unchanged to
test passengers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import codes, text
from keelson.operators import binning, encode, scale
from keelson.operators.scale import fitted_row, fitted_value
from keelson.plans.sql import PASSENGERS_CTE, TITLE
from keelson.sources.manifests import PASSENGER_COLUMNS, all_passengers, read_table, tag_split


def _train():
    return F.col("split") == F.lit("train")


# -- ordinal model table ---------------------------------------------------

ORDINAL_FEATURES = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked", "Salutation",
                    "Ticket_Lett", "Ticket_Len", "Cabin_Lett", "FamilySize", "IsAlone"]
FILLED = ["Age", "Fare", "Embarked"]


def _ordinal_codes(passengers: DataFrame) -> DataFrame:
    df = passengers.withColumns({
        "Sex": codes.sex_code("Sex"),
        "Embarked": codes.port_code("Embarked").cast("double"),
        "Salutation": codes.salutation_code("Name"),
        "Ticket_Lett": codes.ticket_code("Ticket"),
        "Ticket_Len": text.text_length("Ticket"),
        "Cabin_Lett": codes.deck_code("Cabin"),
        "FamilySize": F.col("SibSp") + F.col("Parch") + F.lit(1),
    })
    return df.withColumn("IsAlone", (F.col("FamilySize") == 1).cast("int"))


def filled_ordinal(coded: DataFrame, fitted) -> DataFrame:
    """``coded`` with the fitted means in place of missing ages, fares and port codes."""
    return coded.withColumns({c: F.coalesce(F.col(c), fitted[c]) for c in FILLED})


def coded_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordinal columns of every distinct passenger, not filled yet.

    Rows are coded before copies are dropped, so that names, tickets and cabins
    aren't shuffled; a hash of the whole row tells different rows apart."""
    rows = tag_split(read_table(spark, data_dir, "passenger_train"), read_table(spark, data_dir, "passenger_test"))
    coded = _ordinal_codes(rows.withColumn("__row", F.xxhash64(*PASSENGER_COLUMNS)))
    return coded.select("PassengerId", "split", "Survived", *ORDINAL_FEATURES, "__row").distinct().drop("__row")


def coded_fills(coded: DataFrame) -> DataFrame:
    """One row: the means of age, fare and port code."""
    return coded.agg(*[F.avg(c).alias(c) for c in FILLED])


def ordinal_fills(train: DataFrame) -> DataFrame:
    """One row: the training means of age, fare and port code."""
    return coded_fills(_ordinal_codes(train))


def fit_ordinal(train: DataFrame):
    """The ordinal fills, evaluated once."""
    return fitted_row(ordinal_fills(train))


def apply_ordinal(passengers: DataFrame, fitted) -> DataFrame:
    """The ordinal columns of any passenger rows, with fitted fills."""
    df = filled_ordinal(_ordinal_codes(passengers), fitted)
    if "Survived" not in df.columns:
        df = df.withColumn("Survived", F.lit(None).cast("int"))
    if "split" not in df.columns:
        df = df.withColumn("split", F.lit(None).cast("string"))
    return df.select("PassengerId", "split", "Survived", *ORDINAL_FEATURES)


def ordinal_table(passengers: DataFrame) -> DataFrame:
    """All-numeric model table: recoded sex and port, mean-filled age, fare and
    port code, salutation, ticket and deck codes, family size, alone flag."""
    return apply_ordinal(passengers, fit_ordinal(passengers.where(_train())))


def features_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordinal model table for every distinct passenger."""
    return ordinal_table(all_passengers(spark, data_dir))


FEATURES_ORDINAL_SQL = f"""
WITH {PASSENGERS_CTE},
o AS (
  SELECT PassengerId, split, Survived, Pclass,
         CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS Sex,
         Age, SibSp, Parch, Fare,
         CAST(CASE Embarked WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS DOUBLE) AS port,
         regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) AS sal, substr(Ticket, 1, 1) AS t1,
         CAST(length(Ticket) AS INT) AS Ticket_Len, substr(Cabin, 1, 1) AS c1
  FROM p
),
m AS (SELECT avg(Age) AS ma, avg(Fare) AS mf, avg(port) AS mp FROM o WHERE split = 'train')
SELECT PassengerId, split, Survived, Pclass, Sex, coalesce(Age, ma) AS Age, SibSp, Parch,
       coalesce(Fare, mf) AS Fare, coalesce(port, mp) AS Embarked,
       CASE WHEN sal IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir',
                         'Jonkheer', 'Dona') THEN 5
            WHEN sal = 'Mr' THEN 1 WHEN sal IN ('Miss', 'Mlle', 'Ms') THEN 2
            WHEN sal IN ('Mrs', 'Mme') THEN 3 WHEN sal = 'Master' THEN 4 ELSE 0 END AS Salutation,
       CASE WHEN t1 = '1' THEN 1 WHEN t1 = '2' THEN 2 WHEN t1 IN ('3', 'S', 'C', 'A') THEN 3
            ELSE 0 END AS Ticket_Lett,
       Ticket_Len,
       CASE WHEN c1 IN ('A', 'C', 'F') THEN 1 WHEN c1 IN ('B', 'D', 'E') THEN 2 ELSE 0 END AS Cabin_Lett,
       SibSp + Parch + 1 AS FamilySize, CAST(SibSp + Parch = 0 AS INT) AS IsAlone
FROM o, m
"""


# -- shared one-hot vocabulary ---------------------------------------------

def level_columns() -> list[tuple[str, object]]:
    """Categorical columns of the one-hot vocabulary, as (name, level expression)."""
    return [
        ("Pclass", F.col("Pclass").cast("string")),
        ("Sex", F.col("Sex")),
        ("Embarked", F.coalesce(F.col("Embarked"), F.lit("S"))),
        ("Cabin_Letter", text.first_letter("Cabin", "n")),
        ("Name_Title", F.coalesce(text.name_title("Name"), F.lit("nan"))),
    ]


def shared_vocabulary(passengers: DataFrame, columns=None) -> DataFrame:
    """Levels present in both splits, per column, ordered by the smallest
    training PassengerId holding them.  One grouped pass over all columns."""
    columns = columns or level_columns()
    pairs = F.array(*[F.struct(F.lit(name).alias("column"), expr.cast("string").alias("level"))
                      for name, expr in columns])
    long = passengers.select("PassengerId", "split", F.inline(pairs)).where(F.col("level").isNotNull())
    train = _train()
    vocab = long.groupBy("column", "level").agg(
        F.count_if(train).alias("train_count"),
        F.count_if(~train).alias("test_count"),
        F.min(F.when(train, F.col("PassengerId"))).alias("__first"),
    ).where((F.col("train_count") > 0) & (F.col("test_count") > 0))
    from pyspark.sql import Window
    pos = F.row_number().over(Window.partitionBy("column").orderBy("__first")) - 1
    return vocab.select("column", "level", F.concat_ws("_", "column", "level").alias("flag"),
                        pos.cast("int").alias("position"), "train_count", "test_count")


def shared_level_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted one-hot vocabulary of the categorical passenger columns."""
    return shared_vocabulary(all_passengers(spark, data_dir))


SHARED_LEVEL_VOCABULARY_SQL = f"""
WITH {PASSENGERS_CTE},
l AS (
  SELECT PassengerId, split, 'Pclass' AS "column", CAST(Pclass AS VARCHAR) AS level FROM p
  UNION ALL SELECT PassengerId, split, 'Sex', Sex FROM p
  UNION ALL SELECT PassengerId, split, 'Embarked', coalesce(Embarked, 'S') FROM p
  UNION ALL SELECT PassengerId, split, 'Cabin_Letter', coalesce(substr(Cabin, 1, 1), 'n') FROM p
  UNION ALL SELECT PassengerId, split, 'Name_Title', coalesce({TITLE}, 'nan') FROM p
),
v AS (
  SELECT "column", level, count(*) FILTER (WHERE split = 'train') AS train_count,
         count(*) FILTER (WHERE split = 'test') AS test_count,
         min(PassengerId) FILTER (WHERE split = 'train') AS first_id
  FROM l WHERE level IS NOT NULL GROUP BY ALL
)
SELECT "column", level, "column" || '_' || level AS flag,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY first_id) - 1 AS INT) AS position,
       train_count, test_count
FROM v WHERE train_count > 0 AND test_count > 0
"""


def one_hot_shared(df: DataFrame, vocab_rows: list[tuple[str, str, str]], columns=None) -> DataFrame:
    """Flags for a collected shared vocabulary (column, level, flag); the
    vocabulary is bounded by the categorical levels, not by the rows."""
    exprs = dict(columns or level_columns())
    taken = {c.lower() for c in df.columns}
    out = {}
    for column, level, flag in vocab_rows:
        out[encode.safe_name(flag, taken)] = F.coalesce(
            (exprs[column].cast("string") == F.lit(level)).cast("int"), F.lit(0))
    return df.withColumns(out)


# -- fixed one-hot and label encoding --------------------------------------

FIXED_LEVELS = [("Pclass", [1, 2, 3]), ("Sex", ["female", "male"]), ("Embarked", ["C", "Q", "S"])]


def one_hot_encode(spark: SparkSession, data_dir: str, drop_first: bool = False) -> DataFrame:
    """Indicator columns for class, sex and port over fixed levels."""
    df = all_passengers(spark, data_dir)
    flags = {}
    for col, levels in FIXED_LEVELS:
        flags.update(encode.one_hot(F.col(col), levels, col, drop_first))
    return df.select("PassengerId", "split", *[e.alias(n) for n, e in flags.items()])


ONE_HOT_ENCODE_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, split,
       CAST(coalesce(Pclass = 1, false) AS INT) AS Pclass_1,
       CAST(coalesce(Pclass = 2, false) AS INT) AS Pclass_2,
       CAST(coalesce(Pclass = 3, false) AS INT) AS Pclass_3,
       CAST(coalesce(Sex = 'female', false) AS INT) AS Sex_female,
       CAST(coalesce(Sex = 'male', false) AS INT) AS Sex_male,
       CAST(coalesce(Embarked = 'C', false) AS INT) AS Embarked_C,
       CAST(coalesce(Embarked = 'Q', false) AS INT) AS Embarked_Q,
       CAST(coalesce(Embarked = 'S', false) AS INT) AS Embarked_S
FROM p
"""


def title_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title codes by code-point order of the titles of both feeds."""
    df = all_passengers(spark, data_dir).withColumn("Name_Title", text.name_title("Name"))
    vocab = encode.label_vocabulary(df, "Name_Title", "title_code")
    return encode.label_encode(df, "Name_Title", vocab, "title_code") \
        .select("PassengerId", "split", "Name_Title", "title_code")


TITLE_LABEL_ENCODE_SQL = f"""
WITH {PASSENGERS_CTE},
t AS (SELECT PassengerId, split, {TITLE} AS Name_Title FROM p),
v AS (SELECT Name_Title, CAST(row_number() OVER (ORDER BY Name_Title) - 1 AS INT) AS title_code
      FROM (SELECT DISTINCT Name_Title FROM t WHERE Name_Title IS NOT NULL))
SELECT PassengerId, split, Name_Title, title_code FROM t LEFT JOIN v USING (Name_Title)
"""


# -- scaling ---------------------------------------------------------------

def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare standardised with training mean and population std."""
    df = all_passengers(spark, data_dir)
    out = scale.standard_scale(df, df.where(_train()), ["Age", "Fare"])
    return out.select("PassengerId", "split", "Age_std", "Fare_std")


STANDARD_SCALE_SQL = f"""
WITH {PASSENGERS_CTE},
s AS (SELECT avg(Age) ma, stddev_pop(Age) sa, avg(Fare) mf, stddev_pop(Fare) sf
      FROM p WHERE split = 'train')
SELECT PassengerId, split,
       CASE WHEN sa = 0 THEN CASE WHEN Age IS NOT NULL THEN 0.0 END ELSE (Age - ma) / sa END AS Age_std,
       CASE WHEN sf = 0 THEN CASE WHEN Fare IS NOT NULL THEN 0.0 END ELSE (Fare - mf) / sf END AS Fare_std
FROM p, s
"""


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare rescaled by the training minimum and maximum."""
    df = all_passengers(spark, data_dir)
    out = scale.min_max_scale(df, df.where(_train()), ["Age", "Fare"])
    return out.select("PassengerId", "split", "Age_mm", "Fare_mm")


MIN_MAX_SCALE_SQL = f"""
WITH {PASSENGERS_CTE},
s AS (SELECT min(Age) la, max(Age) ha, min(Fare) lf, max(Fare) hf FROM p WHERE split = 'train')
SELECT PassengerId, split,
       CASE WHEN ha = la THEN CASE WHEN Age IS NOT NULL THEN 0.0 END ELSE (Age - la) / (ha - la) END AS Age_mm,
       CASE WHEN hf = lf THEN CASE WHEN Fare IS NOT NULL THEN 0.0 END ELSE (Fare - lf) / (hf - lf) END AS Fare_mm
FROM p, s
"""


# -- binning ---------------------------------------------------------------

def fare_quantile_bins(spark: SparkSession, data_dir: str, q: int = 4) -> DataFrame:
    """Equal-frequency fare bins with edges fitted on training fares."""
    df = all_passengers(spark, data_dir)
    probs = [i / q for i in range(q)] + [1.0]
    edges = fitted_value(binning.quantile_edges(df.where(_train()), "Fare", probs))
    df = df.withColumn("__edges", edges)
    idx = binning.bin_index(F.col("Fare"), F.col("__edges"), len(probs))
    df = df.withColumn("fare_bin", idx)
    lo, hi = binning.bin_bounds(F.col("fare_bin"), F.col("__edges"))
    return df.select("PassengerId", "split", "Fare", "fare_bin", lo.alias("lo"), hi.alias("hi"))


FARE_QUANTILE_BINS_SQL = f"""
WITH {PASSENGERS_CTE},
e AS (SELECT list_sort(list_distinct(quantile_cont(Fare, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS edges
      FROM p WHERE split = 'train' AND Fare IS NOT NULL),
b AS (
  SELECT p.*, edges,
         CASE WHEN Fare IS NULL OR Fare < edges[1] OR Fare > edges[-1] THEN NULL
              ELSE CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < Fare)) AS INT) END AS fare_bin
  FROM p, e
)
SELECT PassengerId, split, Fare, fare_bin, edges[fare_bin + 1] AS lo, edges[fare_bin + 2] AS hi FROM b
"""


def age_equal_width_bins(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k equal-width age bins spanning the training age range."""
    df = all_passengers(spark, data_dir)
    edges = fitted_value(binning.equal_width_edges(df.where(_train()), "Age", k))
    idx = binning.bin_index(F.col("Age"), edges, k + 1)
    return df.select("PassengerId", "split", "Age", idx.alias("age_bin"))


AGE_EQUAL_WIDTH_BINS_SQL = f"""
WITH {PASSENGERS_CTE},
s AS (SELECT min(Age) AS m, max(Age) AS mx FROM p WHERE split = 'train'),
e AS (SELECT m, mx, list_transform(range(1, 5), lambda i: m + i * ((mx - m) / 5)) AS inner_edges FROM s)
SELECT PassengerId, split, Age,
       CASE WHEN Age IS NULL OR Age < m OR Age > mx THEN NULL
            ELSE CAST(len(list_filter(inner_edges, lambda x: x < Age)) AS INT) END AS age_bin
FROM p, e
"""


def age_band_edges(spark: SparkSession, data_dir: str, edges: tuple = (7, 16)) -> DataFrame:
    """Age bands over fixed right-closed edges."""
    df = all_passengers(spark, data_dir)
    return df.select("PassengerId", "split", "Age",
                     binning.fixed_bands(F.col("Age"), list(edges)).alias("Age_Band"))


AGE_BAND_EDGES_SQL = f"""
WITH {PASSENGERS_CTE}
SELECT PassengerId, split, Age,
       CASE WHEN Age IS NULL THEN NULL WHEN Age <= 7 THEN 1 WHEN Age <= 16 THEN 2 ELSE 3 END AS Age_Band
FROM p
"""
