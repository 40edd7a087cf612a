"""Indicator (one-hot) encoding with sorted levels, like ``pd.get_dummies``.

Levels are fitted as the sorted distinct non-null values (a small, capped
action); encoding is one projection. A NULL or unseen value gives all zeros.
Where there may be any number of levels, ``level_vectors`` encodes them as one
sparse vector instead of a column each.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.missing import quoted

MAX_LEVELS = 1000


def fit_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    levels = (
        df.where(quoted(column).isNotNull()).select(quoted(column).alias("v")).distinct()
        .orderBy("v").limit(max_levels + 1).collect()
    )
    if len(levels) > max_levels:
        raise ValueError(f"{column!r} has more than {max_levels} levels")
    return [r["v"] for r in levels]


def one_hot(df: DataFrame, column: str, levels: list, drop_first: bool = True, prefix: bool = True,
            keep_source: bool = True) -> DataFrame:
    """Append 0/1 indicators per level, named ``<column>_<level>`` or by the bare level."""
    used = levels[1:] if drop_first else levels
    names = [f"{column}_{lv}" if prefix else str(lv) for lv in used]
    clash = set(names) & set(df.columns) or len({n.lower() for n in names}) < len(names)
    if clash:
        raise ValueError(f"indicator names collide: {names}")
    src = [quoted(c) for c in df.columns if keep_source or c != column]
    ind = [quoted(column).eqNullSafe(F.lit(lv)).cast("int").alias(n) for lv, n in zip(used, names)]
    return df.select(*src, *ind)


def level_vectors(df: DataFrame, train: DataFrame, measures: list[str], levels: str, vector: str) -> tuple[DataFrame, list[str]]:
    """Append ``vector``: the measures, then a 0/1 indicator for each level found in ``train``.

    ``levels`` is an array column with the names of a row's levels. Returns the names of all
    places of the vector as well. Levels that ``train`` lacks are left out; a missing measure is
    NaN in the vector.
    """
    names, inputs = [], list(measures)
    number = train.select(F.explode(quoted(levels)).alias("level")).distinct().count()
    if number:
        fitted = CountVectorizer(inputCol=levels, outputCol="_levels", binary=True, vocabSize=number).fit(train)
        df, names, inputs = fitted.transform(df), fitted.vocabulary, [*inputs, "_levels"]
    out = VectorAssembler(inputCols=inputs, outputCol=vector, handleInvalid="keep").transform(df)
    return out.drop("_levels"), [*measures, *names]
