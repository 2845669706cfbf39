"""The per-series modelling chain, built once and shared by every output.

:class:`SeriesModels` wires training rows, the chronological split, scaling,
both model families, their hold-out metrics, the series state and the future
rows for one cleaned table and one series key.  Given a folder, it writes the
columns it needs of the cleaned table, the split and its scaling there once and reads them
back, so that the many plans that use them start from stored tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from finplan.operators import boosting, forecasting, training
from finplan.settings import FEATURES, HORIZON, MIN_TRAIN_ROWS, TARGET
from finplan.sources import models as model_store


class SeriesModels:
    """Train, evaluate and forecast every series of a cleaned table.

    ``keys`` is the series key; ``order`` sorts the rows of a series (period
    first).  The features of ``clean`` must already exist.  ``folder`` is a
    shared folder of this run's own for the tables that several stages read;
    without it they are worked out again by each stage.  ``extra`` names further
    columns that these tables keep.  If ``clean`` is a ``stored`` table already,
    only the others are written.  ``monthly`` says that no series has two rows in a month.
    """

    def __init__(self, clean: DataFrame, keys: Sequence[str], order: Sequence[str],
                 horizon: int = HORIZON, min_rows: int = MIN_TRAIN_ROWS, boost_params: dict | None = None,
                 folder: str | None = None, extra: Sequence[str] = (), stored: bool = False, monthly: bool = False):
        self.folder = folder
        self.keys = list(keys)
        self.order = [c for c in order if c not in self.keys]
        self.columns = list(dict.fromkeys([*self.keys, "period", *self.order, *FEATURES, TARGET, *extra]))
        self.clean = clean if stored else self._stored(clean.select(*self.columns), "clean")
        self.horizon = horizon
        self.min_rows = min_rows
        self.boost_params = boost_params or {}
        self.monthly = monthly

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        if self.folder is None:
            return df
        df.write.parquet(f"{self.folder}/{name}")
        return df.sparkSession.read.parquet(f"{self.folder}/{name}")

    @cached_property
    def training_rows(self) -> DataFrame:
        return training.training_rows(self.clean, self.keys, self.min_rows)

    @cached_property
    def split(self) -> DataFrame:
        rows = training.usable_rows(self.clean, self.keys).select(*self.columns)
        return self._stored(training.chronological_split(rows, self.keys, self.order, min_rows=self.min_rows, monthly=self.monthly), "split")

    @cached_property
    def scaling(self) -> DataFrame:
        return self._stored(training.feature_scaling(self.split, self.keys), "scaling")

    @cached_property
    def linear_models(self) -> DataFrame:
        return training.linear_train(self.split, self.keys, scaling=self.scaling)

    @cached_property
    def linear_metrics(self) -> DataFrame:
        return training.linear_metrics(self.linear_models, self.split, self.keys)

    @cached_property
    def boosted_models(self) -> DataFrame:
        return boosting.boosted_train(self.split, self.keys, self.order, **self.boost_params)

    @cached_property
    def boosted_metrics(self) -> DataFrame:
        return boosting.boosted_metrics(self.boosted_models, self.split, self.keys)

    @cached_property
    def state(self) -> DataFrame:
        return forecasting.series_state(self.clean, self.keys, self.order)

    def store_models(self, paths: Mapping[str, str]) -> None:
        """Save model tables and use the saved copies from then on.

        ``paths`` maps a family (``linear`` or ``boosted``) to a folder.  Each
        table is trained once, written, and read back, so later metrics and
        forecasts read the stored models instead of training again, and a
        lost executor recomputes from the stored table.  Call it before
        building metrics or forecasts.
        """
        for family, path in paths.items():
            attr = f"{family}_models"
            model_store.save_models(getattr(self, attr), path)
            self.__dict__[attr] = model_store.load_models(self.clean.sparkSession, path)

    @cached_property
    def modelled_series(self) -> DataFrame:
        """Keys of the series with train rows: those both model families fit.

        Taken from the split, not from a model table, so building future rows
        never runs a trainer a second time.
        """
        return self.split.where("split = 'train'").select(*self.keys).distinct()

    @cached_property
    def future(self) -> DataFrame:
        return forecasting.future_features(self.state, self.clean, self.modelled_series, self.keys, self.horizon)

    def linear_forecast(self, models: DataFrame | None = None) -> DataFrame:
        models = self.linear_models if models is None else models
        return forecasting.linear_forecast(self.future, models, self.state, self.keys)

    def boosted_forecast(self, models: DataFrame | None = None) -> DataFrame:
        models = self.boosted_models if models is None else models
        return boosting.boosted_forecast(self.future, models, self.state, self.keys)

    def combined_forecasts(self) -> DataFrame:
        return forecasting.combined_forecasts(self.linear_forecast(), self.boosted_forecast())

    def combined_metrics(self) -> DataFrame:
        return self.linear_metrics.unionByName(self.boosted_metrics)

    def importance(self) -> DataFrame:
        return boosting.feature_importance(self.boosted_models)
