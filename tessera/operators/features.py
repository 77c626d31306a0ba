"""Feature engineering on Spark ML: frequency indexes, one-hot vectors, min-max scaling,
feature hashing, indicator columns and the fitted churn preparation pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (FeatureHasher, MinMaxScaler, OneHotEncoder, SQLTransformer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.clean import column_means, fitted_modes


def frequency_indexer(cols: list[str], suffix: str = "_index") -> StringIndexer:
    """Index by falling frequency, ties by ascending value; null and unseen values get
    one extra index (the number of distinct values)."""
    return StringIndexer(inputCols=cols, outputCols=[c + suffix for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def index_categories(df: DataFrame, cols: list[str], keep_null: bool = True) -> DataFrame:
    """Add c_index (double) per column. With ``keep_null`` false a null value keeps a null
    index instead of the extra one."""
    indexed = frequency_indexer(cols).fit(df).transform(df)
    if keep_null:
        return indexed
    return indexed.withColumns({c + "_index": F.when(F.col(c).isNotNull(), F.col(c + "_index"))
                                for c in cols})


def one_hot(df: DataFrame, cols: list[str]) -> DataFrame:
    """c_vec: k + 1 slots per column (k values plus null), as arrays of doubles."""
    indexed = frequency_indexer(cols).fit(df).transform(df)
    encoder = OneHotEncoder(inputCols=[c + "_index" for c in cols],
                            outputCols=[c + "_onehot" for c in cols], dropLast=False)
    encoded = encoder.fit(indexed).transform(indexed)
    return encoded.withColumns({c + "_vec": vector_to_array(c + "_onehot") for c in cols})


def scale_min_max(df: DataFrame, cols: list[str], digits: int | None = 3,
                  suffix: str = "_scaled") -> DataFrame:
    """(x - min) / (max - min) per column, 0.5 for a constant column, rounded half to even."""
    bounds = df.agg(*[F.min(c).alias(f"mn_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"mx_{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        mn, mx = bounds[f"mn_{i}"], bounds[f"mx_{i}"]
        if mn is None:
            scaled = F.lit(None).cast("double")
        elif mx == mn:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.5))
        else:
            scaled = (F.col(c) - F.lit(mn)) / F.lit(mx - mn)
        out[c + suffix] = F.bround(scaled, digits) if digits is not None else scaled
    return df.withColumns(out)


def hash_features(df: DataFrame, numeric: list[str], categorical: list[str],
                  size: int = 1 << 18, out: str = "features") -> DataFrame:
    """Hashing trick: numbers add their value at the slot of the column name, strings add
    1.0 at the slot of 'name=value' (MurmurHash3, seed 42, modulo ``size``)."""
    return hasher(numeric, categorical, size, out).transform(df)


def hasher(numeric: list[str], categorical: list[str], size: int = 1 << 18,
           out: str = "features") -> FeatureHasher:
    return FeatureHasher(inputCols=numeric + categorical, categoricalCols=categorical,
                         numFeatures=size, outputCol=out)


def sparse_parts(df: DataFrame, vector_col: str) -> DataFrame:
    """Split a vector column into ``indices`` (ascending) and ``values`` arrays of its
    stored entries without densifying it."""
    parts = F.unwrap_udt(F.col(vector_col))
    dense_idx = F.sequence(F.lit(0), F.size(parts["values"]) - 1)
    indices = F.when(parts["type"] == 0, parts["indices"]).otherwise(dense_idx)
    return df.withColumns({"indices": indices, "values": parts["values"]})


def dummy_columns(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """One 0/1 column per distinct non-null value of ``col``, in ascending order, named
    prefix + lower-cased value; a null gives all zeros. Values that differ only in case get
    a number after the name of the first."""
    values = sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())
    prefix = f"{col}_" if prefix is None else prefix
    names: dict[str, str] = {}
    for v in values:
        name, n = f"{prefix}{v.lower()}", 2
        while name in names:
            name, n = f"{prefix}{v.lower()}_{n}", n + 1
        names[name] = v
    return df.withColumns({name: F.when(F.col(col) == F.lit(v), 1).otherwise(0) for name, v in names.items()})


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(value))


def fit_preparation(train: DataFrame, numeric: list[str], flag: str, indexed: list[str],
                    encoded: list[str], out: str = "features") -> PipelineModel:
    """Fit the full preparation on ``train`` and return it as one ``PipelineModel``.

    Stages: mean imputation of ``numeric`` and mode imputation of the categorical
    columns (fitted constants in a SQLTransformer), a strict 0/1 ``flag``, frequency
    indexes, min-max scaling of the numeric vector, one-hot vectors for ``encoded`` and
    the final assembly. The model saves and loads like any Spark ML pipeline.
    """
    categorical = indexed + encoded
    means = column_means(train, numeric)
    modes = fitted_modes(train, categorical)
    fills = [f"coalesce(nanvl(`{c}`, {_sql_literal(means[c])}), {_sql_literal(means[c])}) AS `{c}_clean`"
             if means[c] is not None else f"`{c}` AS `{c}_clean`" for c in numeric]
    fills += [f"coalesce(`{c}`, {_sql_literal(modes[c])}) AS `{c}_clean`" for c in categorical]
    fills.append(f"CASE WHEN `{flag}` > 0 AND NOT isnan(`{flag}`) THEN 1.0 ELSE 0.0 END AS `{flag}_clean`")
    impute = SQLTransformer(statement="SELECT *, " + ", ".join(fills) + " FROM __THIS__")
    indexer = StringIndexer(inputCols=[c + "_clean" for c in categorical],
                            outputCols=[c + "_index" for c in categorical],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    stages = [
        indexer,
        VectorAssembler(inputCols=[c + "_clean" for c in numeric], outputCol="numeric_raw",
                        handleInvalid="keep"),
        MinMaxScaler(inputCol="numeric_raw", outputCol="numeric_scaled"),
        OneHotEncoder(inputCols=[c + "_index" for c in encoded],
                      outputCols=[c + "_vec" for c in encoded], handleInvalid="keep"),
        VectorAssembler(inputCols=["numeric_scaled", flag + "_clean"]
                        + [c + "_index" for c in indexed] + [c + "_vec" for c in encoded],
                        outputCol=out),
    ]
    fitted = Pipeline(stages=stages).fit(impute.transform(train))
    return PipelineModel(stages=[impute] + fitted.stages)
