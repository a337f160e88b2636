"""Shared fragments of the reference SQL (DuckDB dialect) for the job tests.

Views are the feed names: passenger_train, passenger_test,
baseline_predictions, member_scores, forest_grid.
"""

# Distinct passengers of each feed and of both, tagged by split.
PASSENGERS_CTE = """
tr AS (SELECT DISTINCT * FROM passenger_train),
te AS (SELECT DISTINCT * FROM passenger_test),
p AS (
  SELECT PassengerId, 'train' AS split, Survived, Pclass, Name, Sex, Age, SibSp, Parch,
         Ticket, Fare, Cabin, Embarked FROM tr
  UNION ALL
  SELECT PassengerId, 'test' AS split, CAST(NULL AS INT), Pclass, Name, Sex, Age, SibSp, Parch,
         Ticket, Fare, Cabin, Embarked FROM te
)"""

# First token after the first comma of Name, dot kept; null without one.
TITLE = r"NULLIF(regexp_extract(Name, '^[^,]*,\s*(\S+)', 1), '')"

SURNAME = "split_part(Name, ',', 1)"
