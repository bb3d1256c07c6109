"""Ridge and logistic regression on game rows with nullable features."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.numbers import STABLE_DECIMALS, TOLERANCE
from chalkline.models.evaluation import log_odds_to_probability, clip
from chalkline.sources.warehouse import Warehouse

# Regularization strength, as a number of pseudo-games in which the feature has no effect. Totals
# are noisy and one player's form is a weak signal, so form is shrunk far more than betting lines.
FORM_PRIOR_GAMES = 1_600
LINE_PRIOR_GAMES = 100


@dataclass(frozen=True)
class ColumnProfile:
    """Summary statistics for one column of the training data."""

    name: str
    count: int = 0
    mean: float = 0.0
    deviation: float = 0.0
    low: float = 0.0
    high: float = 0.0

    @property
    def varies(self) -> bool:
        return self.high - self.low > TOLERANCE

    def standardized(self, factor: float = 1.0) -> str:
        """Return a SQL expression for the column's z-score, multiplied by ``factor``.

        Nulls are imputed with the mean, and values are clipped to the training range.
        """
        if not self.varies:
            return "0D"
        mean, scale = (
            round(x, STABLE_DECIMALS) for x in (self.mean, factor / self.deviation)
        )
        value = f"least(greatest(coalesce({self.name}, {mean!r}D), {self.low!r}D), {self.high!r}D)"
        return f"({value} - {mean!r}D) * {scale!r}D"


def profile_columns(df: DataFrame, names: Sequence[str]) -> list[ColumnProfile]:
    """Profile numeric columns in one pass."""
    value = F.col("value").cast("double")
    values = df.unpivot([], list(names), "name", "value").dropna()
    aggs = [
        agg_func(value) for agg_func in (F.count, F.avg, F.stddev_pop, F.min, F.max)
    ]
    profiles = {
        row.name: ColumnProfile(*row)
        for row in values.groupBy("name").agg(*aggs).collect()
    }
    return [profiles.get(name, ColumnProfile(name)) for name in names]


def assemble_features(exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into an MLlib ``features`` vector."""
    return array_to_vector(F.expr(f"array({', '.join(exprs)})")).alias("features")


@dataclass(frozen=True)
class LinearModel:
    """A fitted model and the training statistics used to impute and scale its features."""

    target: ColumnProfile
    inputs: list[ColumnProfile]
    coefficients: list[float]
    intercept: float
    logistic: bool

    def predict(self) -> Column:
        """Return a probability if logistic, else a value clipped to the training target range."""
        terms = [
            profile.standardized(c)
            for profile, c in zip(self.inputs, self.coefficients)
        ]
        score = F.expr(" + ".join([f"{self.intercept!r}D", *terms]))
        if self.logistic:
            return log_odds_to_probability(score)
        return clip(score, self.target.low, self.target.high)

    def save(self, store: Warehouse, name: str) -> None:
        store.save_document(f"models/{name}", asdict(self))

    @classmethod
    def load(cls, store: Warehouse, name: str) -> "LinearModel":
        saved = store.load_document(f"models/{name}")
        target = ColumnProfile(**saved["target"])
        inputs = [ColumnProfile(**item) for item in saved["inputs"]]
        return cls(**{**saved, "target": target, "inputs": inputs})


def _base_log_odds(outcome: ColumnProfile) -> float:
    """Return the log odds of a binary outcome, with Laplace smoothing to keep them finite."""
    successes = outcome.mean * outcome.count
    return math.log((successes + 1) / (outcome.count - successes + 1))


def fit_linear(
    training: DataFrame,
    target: str,
    form_cols: Sequence[str],
    line_cols: Sequence[str],
    *,
    logistic: bool = False,
    scepticism: float = 1.0,
) -> LinearModel | None:
    """Regress ``target`` on ``form_cols`` and ``line_cols``; return ``None`` without training rows.

    ``scepticism`` multiplies the regularization strength for all features.
    """
    outcome, *profiles = profile_columns(training, [target, *form_cols, *line_cols])
    if not outcome.count:
        return None
    inputs = [profile for profile in profiles if profile.varies]
    if not (inputs and outcome.varies):
        intercept = _base_log_odds(outcome) if logistic else outcome.mean
        return LinearModel(outcome, [], [], intercept, logistic)

    # MLlib applies one penalty to all features; scaling a feature up reduces its effective penalty.
    line_scale = math.sqrt(FORM_PRIOR_GAMES / LINE_PRIOR_GAMES)
    scales = [line_scale if profile.name in line_cols else 1.0 for profile in inputs]
    features = assemble_features(
        [profile.standardized(scale) for profile, scale in zip(inputs, scales)]
    )
    examples = training.select(features, F.col(target).cast("double").alias("label"))
    penalty = scepticism * FORM_PRIOR_GAMES / outcome.count
    if logistic:
        estimator = LogisticRegression(regParam=penalty * outcome.deviation**2)
    else:
        estimator = LinearRegression(
            regParam=penalty * outcome.deviation, solver="normal"
        )
    fitted = estimator.setStandardization(False).fit(examples)
    intercept, *coefficients = (
        round(float(x), STABLE_DECIMALS)
        for x in (fitted.intercept, *(fitted.coefficients.toArray() * scales))
    )
    return LinearModel(outcome, inputs, coefficients, intercept, logistic)
