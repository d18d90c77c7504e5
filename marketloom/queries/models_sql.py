"""Brute-force DuckDB SQL reference queries for the `queries.models` results that need no solver."""

from marketloom.queries.features_sql import SPLIT_BY_DATE_SQL

KNN_POOLED_SQL = f"""
WITH months AS ({SPLIT_BY_DATE_SQL}), nearest AS (
    SELECT test.asset_id, test.bar_date, test.label,
           min({{
               'distance': sqrt((test.volatility - train.volatility) ** 2
                                + (test.momentum - train.momentum) ** 2
                                + (test.moving_avg - train.moving_avg) ** 2),
               'bar_date': train.bar_date, 'asset_id': train.asset_id, 'label': train.label
           }}, 5) AS neighbours
    FROM months AS test JOIN months AS train ON train.bar_date < test.bar_date
    WHERE test.split = 'test' AND train.split = 'train'
    GROUP BY 1, 2, 3
)
SELECT asset_id, bar_date, label, list_avg([voter.label FOR voter IN neighbours]) AS probability,
       (probability > 0.5)::INTEGER AS prediction, neighbours[5].distance AS kth_distance
FROM nearest
WHERE len(neighbours) = 5
"""

KNN_PER_ASSET_SQL = f"""
WITH months AS ({SPLIT_BY_DATE_SQL}), nearest AS (
    SELECT asset_id, test.bar_date, test.label, train.label AS vote,
           abs(test.volatility - train.volatility) + abs(test.momentum - train.momentum)
               + abs(test.moving_avg - train.moving_avg) AS distance
    FROM months AS test JOIN months AS train USING (asset_id)
    WHERE test.split = 'test' AND train.split = 'train'
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, test.bar_date ORDER BY distance, train.bar_date) <= 10
)
SELECT asset_id, bar_date, label,
       CASE WHEN min(distance) = 0 THEN avg(vote) FILTER (distance = 0)
            ELSE sum(vote / distance) / sum(1 / distance) END AS probability,
       (probability > 0.5)::INTEGER AS prediction
FROM nearest
GROUP BY asset_id, bar_date, label
HAVING count(*) = 10
"""

NAIVE_BAYES_PER_ASSET_SQL = f"""
WITH months AS ({SPLIT_BY_DATE_SQL}), train AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, label ORDER BY bar_date) AS i,
           label <> first_value(label) OVER (PARTITION BY asset_id ORDER BY bar_date) AS is_second
    FROM months
    WHERE split = 'train'
    WINDOW asset AS (PARTITION BY asset_id)
    QUALIFY least(sum(label) OVER asset, sum(1 - label) OVER asset) >= 3
), dealt AS (
    SELECT asset_id, label,
           (row_number() OVER (PARTITION BY asset_id ORDER BY is_second, i) - 1) % 3 AS fold
    FROM train
), seats AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, label ORDER BY fold) AS i FROM dealt
), inputs AS (
    -- The test rows count as fold -1, which no fit sees.
    SELECT asset_id, bar_date, label, fold, unnest([1, 2, 3]) AS axis,
           unnest([volatility, momentum, moving_avg]) AS x
    FROM (SELECT * FROM train JOIN seats USING (asset_id, label, i)
          UNION ALL BY NAME SELECT *, -1 AS fold FROM months WHERE split = 'test')
), fits AS (
    SELECT asset_id, held_out AS fold, cell_no, label AS guess, axis, count(*) AS n, avg(x) AS mean,
           var_pop(x) + [0.000001, 0.0001, 0.01][cell_no + 1] AS variance
    FROM inputs, range(-1, 3) AS folds (held_out), range(3) AS cells (cell_no)
    WHERE inputs.fold NOT IN (-1, held_out)
    GROUP BY 1, 2, 3, 4, 5
), guesses AS (
    SELECT asset_id, bar_date, label, fold, cell_no, guess,
           ln(max(n)) - sum((x - mean) ** 2 / variance + ln(variance)) / 2 AS likelihood
    FROM inputs JOIN fits USING (asset_id, fold, axis)
    GROUP BY ALL
), calls AS (
    SELECT asset_id, bar_date, label, fold, cell_no,
           first(guess ORDER BY likelihood DESC, guess) AS prediction
    FROM guesses
    GROUP BY ALL
), best AS (
    SELECT asset_id, cell_no, avg(accuracy) AS cv_accuracy
    FROM (SELECT asset_id, cell_no, fold, avg((prediction = label)::INTEGER) AS accuracy
          FROM calls WHERE fold >= 0 GROUP BY ALL)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY asset_id ORDER BY round(cv_accuracy, 9) DESC, cell_no) = 1
)
SELECT asset_id, bar_date, label, cell_no::INTEGER AS best_cell_no, cv_accuracy, prediction
FROM calls JOIN best USING (asset_id, cell_no)
WHERE fold = -1
"""
