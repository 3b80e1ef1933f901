"""limnocast: probabilistic forecasts of daily yes/no lake events on Spark.

The package turns long tables of lake observations and ensemble weather into
daily features, fits a logistic model per site, produces reproducible
300-member ensemble forecasts, and scores them against baseline models.
Every operator is a function from DataFrames to a DataFrame.
"""

from limnocast.config import ForecastConfig

__all__ = ["ForecastConfig"]
