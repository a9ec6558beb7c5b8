"""ID indexing and matrix factorisation as ``pyspark.ml`` stages.

These replace ``StringIndexer`` and ``ALS`` in code built on ``Pipeline``, ``ParamGridBuilder`` and
``TrainValidationSplit``. They have the same parameter names, setters and getters, and both the
estimators and the fitted models support ML persistence. Unlike the MLlib stages, they never collect
the IDs into one process or all of an ID's ratings into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasRegParam,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.factorization import fit
from starweave.operators.indexing import assign_id_indices
from starweave.operators.model import FactorModel, Settings
from starweave.operators.recommendations import recommend_users, recommend
from starweave.operators.skew import lookup
from starweave.sources.scratch import materialize
from starweave.sources.store import VersionedStore, Version

# Maps each ALSConfig field to its ML Param name.
_PARAMETER_NAMES = {
    "rank": "rank",
    "reg": "regParam",
    "sweeps": "maxIter",
    "nonnegative": "nonnegative",
    "implicit": "implicitPrefs",
    "alpha": "alpha",
    "start": "start",
    "seed": "seed",
    "user_blocks": "numUserBlocks",
    "business_blocks": "numItemBlocks",
}


def _make_param(name: str, doc: str, converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _with_accessors(stage: type[Params]) -> type[Params]:
    """Add a setter and getter for each Param, e.g. ``setRank`` and ``getRank`` for ``rank``."""

    def add_accessors(name: str) -> None:
        suffix = name[0].upper() + name[1:]
        setattr(stage, f"set{suffix}", lambda self, value: self._set(**{name: value}))
        setattr(stage, f"get{suffix}", lambda self: self.getOrDefault(name))

    for name in dir(stage):
        if isinstance(getattr(stage, name), Param):
            add_accessors(name)
    stage.setParams = Params._set
    return stage


class _PersistableModel(Model, MLReadable, MLWritable):
    """Base class for models persisted as Param metadata plus a versioned store of their tables."""

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance._save_tables(VersionedStore(self.sparkSession, f"{path}/tables"))
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _PersistableModel:
        metadata = self.loadMetadata(path, self.sparkSession)
        model = self.cls._load_tables(
            VersionedStore(self.sparkSession, f"{path}/tables").latest()
        )
        self.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model


@_with_accessors
class _IndexerParams(HasInputCol, HasOutputCol):
    handleInvalid = _make_param(
        "handleInvalid",
        "for unknown values: null, skip, keep or error",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(handleInvalid="null")


class IdIndexer(
    Estimator, _IndexerParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Assigns zero-based indices to the values of ``inputCol`` by descending frequency."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> IdIndexerModel:
        input_col = self.getInputCol()
        ids = dataset.select(
            F.lit(input_col).alias("side"), F.col(input_col).alias("id")
        ).dropna()
        counts = ids.groupBy("side", "id").agg(F.count("*").alias("n_ratings"))
        return self._copyValues(IdIndexerModel(materialize(assign_id_indices(counts))))


class IdIndexerModel(_PersistableModel, _IndexerParams):
    """Adds each value's index as ``outputCol``.

    ``handleInvalid`` controls unseen values: ``null`` outputs null, ``skip`` drops the row,
    ``keep`` assigns the first unused index, and ``error`` raises.
    """

    def __init__(self, dictionary: DataFrame):
        super().__init__()
        self.dictionary = dictionary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getInputCol()
        output_col = self.getOutputCol()
        strategy = self.getHandleInvalid()
        if strategy not in ("null", "skip", "keep", "error"):
            raise ValueError(
                f"handleInvalid must be null, skip, keep or error, not {strategy!r}"
            )
        fallback = F.lit(self.dictionary.count() if strategy == "keep" else None)
        if strategy == "error":
            fallback = F.raise_error(
                F.concat_ws(" ", F.lit(f"unknown {input_col}:"), input_col)
            )
        mapping_df = self.dictionary.select("id", "id_no").toDF(input_col, output_col)
        indexed_df = lookup(
            dataset, {input_col: mapping_df}, "inner" if strategy == "skip" else "left"
        )
        return indexed_df.select(
            *dataset.columns, F.coalesce(output_col, fallback).alias(output_col)
        )

    def _save_tables(self, store: VersionedStore) -> None:
        store.commit({"dictionary": self.dictionary})

    @classmethod
    def _load_tables(cls, version: Version) -> IdIndexerModel:
        return cls(version.table("dictionary"))


@_with_accessors
class _FactorParams(HasMaxIter, HasRegParam, HasSeed, HasPredictionCol):
    userCol = _make_param("userCol", "column of user ids", TypeConverters.toString)
    itemCol = _make_param("itemCol", "column of business ids", TypeConverters.toString)
    ratingCol = _make_param("ratingCol", "column of stars", TypeConverters.toString)
    rank = _make_param("rank", "numbers in each vector", TypeConverters.toInt)
    nonnegative = _make_param(
        "nonnegative", "allow no negative factor", TypeConverters.toBoolean
    )
    implicitPrefs = _make_param(
        "implicitPrefs", "fit who rated what", TypeConverters.toBoolean
    )
    alpha = _make_param("alpha", "confidence that a star adds", TypeConverters.toFloat)
    start = _make_param("start", "seeded or digest", TypeConverters.toString)
    numUserBlocks = _make_param(
        "numUserBlocks", "parts of the user table", TypeConverters.toInt
    )
    numItemBlocks = _make_param(
        "numItemBlocks", "parts of the item table", TypeConverters.toInt
    )
    coldStartStrategy = _make_param(
        "coldStartStrategy", "drop or nan", TypeConverters.toString
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            userCol="user_id",
            itemCol="business_id",
            ratingCol="stars",
            coldStartStrategy="drop",
            **{
                param: getattr(Settings, field)
                for field, param in _PARAMETER_NAMES.items()
            },
        )


class StarALS(Estimator, _FactorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an ALS factor model. IDs can be of any type and do not need to be indexed first."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    @property
    def settings(self) -> Settings:
        """The current Param values as the ``ALSConfig`` that the operators expect."""
        return Settings(
            **{
                field: self.getOrDefault(param)
                for field, param in _PARAMETER_NAMES.items()
            }
        )

    def _fit(self, dataset: DataFrame) -> StarALSModel:
        ratings = dataset.select(
            self.getUserCol(), self.getItemCol(), self.getRatingCol()
        ).dropna()
        factors = fit(ratings.toDF("user_id", "business_id", "stars"), self.settings)
        return self._copyValues(StarALSModel(factors))


class StarALSModel(_PersistableModel, _FactorParams):
    """A fitted model with the methods of MLlib's ``ALSModel``."""

    def __init__(self, factors: FactorModel):
        super().__init__()
        self.factors = factors

    @property
    def userFactors(self) -> DataFrame:
        """The ``id`` and ``features`` of every user."""
        return self.factors.users.selectExpr("id", "vector::array<float> AS features")

    @property
    def itemFactors(self) -> DataFrame:
        """The ``id`` and ``features`` of every business."""
        return self.factors.businesses.selectExpr(
            "id", "vector::array<float> AS features"
        )

    def recommendForAllUsers(self, numItems: int) -> DataFrame:
        """Return each user's top ``recommendations``, sorted by descending predicted rating."""
        return _format_recommendations(
            recommend(self.factors, numItems), self.getUserCol(), self.getItemCol()
        )

    def recommendForUserSubset(self, dataset: DataFrame, numItems: int) -> DataFrame:
        """Return the top ``recommendations`` for users in ``dataset``, skipping unknown users."""
        users = dataset.select(self.getUserCol()).toDF("user_id")
        matches_df = recommend(self.factors, numItems, users=users)
        return _format_recommendations(matches_df, self.getUserCol(), self.getItemCol())

    def recommendForAllItems(self, numUsers: int) -> DataFrame:
        """Return each business's top users, sorted by descending predicted rating."""
        return _format_recommendations(
            recommend_users(self.factors, numUsers),
            self.getItemCol(),
            self.getUserCol(),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        strategy = self.getColdStartStrategy()
        if strategy not in ("drop", "nan"):
            raise ValueError(
                f"coldStartStrategy must be 'drop' or 'nan', not {strategy!r}"
            )
        pairs = dataset.select(self.getUserCol(), self.getItemCol(), F.struct("*"))
        pairs = pairs.toDF("user_id", "business_id", "given")
        scored_df = self.factors.predict(pairs, keep_cold=strategy == "nan", like=pairs)
        prediction = F.coalesce("prediction", F.lit(float("nan"))).alias(
            self.getPredictionCol()
        )
        return scored_df.select("given.*", prediction)

    def _save_tables(self, store: VersionedStore) -> None:
        self.factors.save(store)

    @classmethod
    def _load_tables(cls, version: Version) -> StarALSModel:
        return cls(FactorModel.load(version))


def _format_recommendations(
    matches_df: DataFrame, query_col: str, match_col: str
) -> DataFrame:
    recommendations = F.transform(
        "matches",
        lambda x: F.struct(
            x.id.alias(match_col), x.score.cast("float").alias("rating")
        ),
    )
    return matches_df.select(
        F.col("id").alias(query_col), recommendations.alias("recommendations")
    )
