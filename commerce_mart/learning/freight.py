"""Estimate the freight tariff from the charges on shipped items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import as_double, safe_divide
from commerce_mart.mart.dimensions import get_product_weights
from commerce_mart.operators.joins import skew_join

# Weight and distance are treated as collinear when 1 - correlation**2 falls below this.
COLLINEARITY_TOLERANCE = 1e-12


def fit_freight_tariff(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Fit freight = base_charge + per_kg * weight + per_km * distance by least squares.

    With two features there is a closed-form solution in the means and covariances, so it takes a
    single pass. All columns except item_count are null if there is no unique solution.
    """
    items = (
        skew_join(shipments, get_product_weights(products), "product_id")
        .select(
            (F.col("product_weight_g") / 1000).alias("kg"),
            F.col("distance_km").alias("km"),
            as_double("freight_value").alias("freight"),
        )
        .dropna()
    )
    var_kg = F.var_pop("kg")
    var_km = F.var_pop("km")
    cov_kg_km = F.covar_pop("kg", "km")
    cov_kg_freight = F.covar_pop("kg", "freight")
    cov_km_freight = F.covar_pop("km", "freight")
    determinant = var_kg * var_km - cov_kg_km * cov_kg_km
    has_unique_solution = determinant > COLLINEARITY_TOLERANCE * var_kg * var_km

    per_kg = (var_km * cov_kg_freight - cov_kg_km * cov_km_freight) / determinant
    per_km = (var_kg * cov_km_freight - cov_kg_km * cov_kg_freight) / determinant
    var_freight = F.var_pop("freight")
    mse = F.greatest(
        var_freight - per_kg * cov_kg_freight - per_km * cov_km_freight, F.lit(0.0)
    )
    fit_exprs = {
        "base_charge": F.avg("freight") - per_kg * F.avg("kg") - per_km * F.avg("km"),
        "per_kg": per_kg,
        "per_km": per_km,
        "rmse": F.sqrt(mse),
        "r_squared": 1 - safe_divide(mse, var_freight),
    }
    return items.agg(
        F.count("*").alias("item_count"),
        *(
            F.when(has_unique_solution, expr).alias(name)
            for name, expr in fit_exprs.items()
        ),
    )
