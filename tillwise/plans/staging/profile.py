"""Distributions used to generate realistic synthetic shop data."""

from datetime import date, timedelta

from pyspark.sql import Column

from tillwise.functions.draws import DeterministicSampler

# Percentage of orders by number of products sampled, and of order lines by quantity.
BASKET_SIZE_WEIGHTS = {1: 55, 2: 28, 3: 12, 4: 5}
QUANTITY_WEIGHTS = {1: 50, 2: 25, 3: 12, 4: 8, 5: 5}

# Pareto shape parameters. Lower values skew popularity toward a few customers or products.
POPULARITY_SHAPES = {"customer": 1.5, "product": 1.2}

# Sale price as a fraction of the catalog price.
PRICE_FACTOR_RANGE = (0.95, 1.0)

# Days before the as-of date: the oldest order, and the earliest and latest signup.
ORDER_HISTORY_DAYS = 365
SIGNUP_DAYS_AGO_RANGE = (540, 30)

CATALOG_SIZE = 150


def history_start(as_of: date) -> date:
    """Return the earliest possible date of a synthetic order."""
    return as_of - timedelta(days=ORDER_HISTORY_DAYS)


def order_date(sampler: DeterministicSampler, as_of: date) -> Column:
    """Sample a date uniformly from the order history period."""
    return sampler.day("order date", history_start(as_of), as_of)


def signup_date(sampler: DeterministicSampler, as_of: date) -> Column:
    """Sample a date uniformly from the signup period."""
    return sampler.day(
        "signup date",
        *(as_of - timedelta(days=days_ago) for days_ago in SIGNUP_DAYS_AGO_RANGE),
    )


def popularity(entity: str, seed: int) -> Column:
    """Sample a popularity weight for a ``customer`` or ``product``, keyed on its id column."""
    return DeterministicSampler(seed, f"{entity}_id").pareto(
        f"{entity} popularity", POPULARITY_SHAPES[entity]
    )


def sample_basket_size(sampler: DeterministicSampler) -> Column:
    """Sample the number of products in an order, before deduplication."""
    return sampler.weighted_choice("basket size", BASKET_SIZE_WEIGHTS)


def quantity(sampler: DeterministicSampler) -> Column:
    """Sample the quantity of an order line."""
    return sampler.weighted_choice("quantity", QUANTITY_WEIGHTS)


def sample_price_factor(sampler: DeterministicSampler) -> Column:
    """Sample a uniform multiplier for the catalog price, with six decimal places."""
    return sampler.between("price factor", *PRICE_FACTOR_RANGE).cast("decimal(7,6)")
