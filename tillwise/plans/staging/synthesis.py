"""Synthetic customers, products and order lines at any scale.

Every value is derived from a hash of the seed and a row number, so the tables are generated in
parallel and are reproducible on any cluster.
"""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    sequence,
    struct,
    zeroifnull,
)

from tillwise.defaults import FIRST_ORDER_ID, SEED, date_or_today
from tillwise.functions.draws import DeterministicSampler
from tillwise.functions.money import retail_price, scale_price
from tillwise.functions.text import truncate_text_columns
from tillwise.operators.groups import first_per_group
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import NumberedRows, number_rows
from tillwise.operators.sampling import WeightedSampler
from tillwise.operators.shares import estimate_num_partitions
from tillwise.plans.staging import profile
from tillwise.plans.staging.words import (
    COUNTRY_NAME_PARTS,
    FIRST_NAME_PARTS,
    LAST_NAME_PARTS,
    MAIL_DOMAINS,
)
from tillwise.schema import CATALOG_WORDS, CUSTOMERS, ORDERS, PRODUCTS
from tillwise.session import run_concurrently
from tillwise.sources.tables import Shop, read_shop, read_table
from tillwise.workspace import materialize

# Generate extra orders to make up for lines lost when repeated products are deduplicated.
_ORDER_OVERSAMPLING_FACTOR = 1.15
_ATTEMPTS_PER_PRODUCT = 8
_MEAN_BASKET_SIZE = fmean(
    profile.BASKET_SIZE_WEIGHTS, weights=profile.BASKET_SIZE_WEIGHTS.values()
)


def generate_customers(
    spark: SparkSession, count: int, as_of: date, seed: int
) -> DataFrame:
    """Generate ``count`` customers with ids from 1. Emails include the id to keep them unique."""
    sampler = DeterministicSampler(seed, "customer_id")

    def sample_name(salt: str, syllables: tuple[list[str], ...]) -> Column:
        parts = (
            sampler.choice(f"{salt} {i}", options)
            for i, options in enumerate(syllables)
        )
        return concat(*parts)

    local_part = lower(concat_ws(".", "first_name", "last_name", "customer_id"))
    return (
        spark.range(1, count + 1)
        .toDF("customer_id")
        .withColumns(
            {
                "first_name": sample_name("first name", FIRST_NAME_PARTS),
                "last_name": sample_name("last name", LAST_NAME_PARTS),
                "country": sample_name("country", COUNTRY_NAME_PARTS),
                "signup_date": profile.signup_date(sampler, as_of),
            }
        )
        .withColumn(
            "email",
            concat(local_part, lit("@"), sampler.choice("domain", MAIL_DOMAINS)),
        )
        .select(*CUSTOMERS.columns)
    )


def generate_products(words: DataFrame, count: int, seed: int) -> DataFrame:
    """Generate ``count`` distinct products, or as many as the vocabulary ``words`` allows.

    Each attempt samples a category, then one of its adjectives and one of its nouns. Names are
    deduplicated per category, keeping the earliest attempt. Attempts run in growing batches
    until there are enough, so the cost scales with ``count``, not the number of possible names.
    """
    vocabulary = _Vocabulary(words)
    num_attempts = _ATTEMPTS_PER_PRODUCT * max(count, 1)
    while True:
        candidates = materialize(vocabulary.draw_names(num_attempts, seed))
        unique_names = first_per_group(
            candidates, ["category", "product_name"], ["try_no"]
        )
        ranked, num_products = number_rows(unique_names, ["try_no"], "product_id")
        if num_products >= count or candidates.count() == vocabulary.combinations():
            break
        num_attempts *= _ATTEMPTS_PER_PRODUCT
    raw_price = DeterministicSampler(seed, "try_no").between(
        "price", col("low"), col("high")
    )
    price = coalesce(retail_price(raw_price), -retail_price(-raw_price))
    products = ranked.filter(col("product_id") <= count).withColumn("unit_price", price)
    return products.withColumns(truncate_text_columns(PRODUCTS)).select(
        *PRODUCTS.columns
    )


def make_order_lines(
    customers: DataFrame, products: DataFrame, count: int, as_of: date, seed: int
) -> DataFrame:
    """Generate exactly ``count`` order lines, or none if ``customers`` or ``products`` is empty.

    Both are sampled with Pareto weights to model repeat customers and bestsellers. Each order
    has one customer, one date and no duplicate products. The last order may be truncated.
    """
    spark = customers.sparkSession
    populations = {
        "customer": customers.select("customer_id"),
        "product": products.select("product_id", "unit_price"),
    }
    customer_sampler, product_sampler = run_concurrently(
        spark,
        lambda entity: WeightedSampler(
            populations[entity], f"{entity}_id", profile.popularity(entity, seed)
        ),
        list(populations),
    )
    lines = _generate_order_lines(
        spark,
        int(count / _MEAN_BASKET_SIZE * _ORDER_OVERSAMPLING_FACTOR),
        product_sampler,
        seed,
    )
    if lines.size < count:
        # Every order has at least one line, so this many suffice. Earlier orders are unchanged.
        lines = _generate_order_lines(spark, count, product_sampler, seed)

    order_sampler = DeterministicSampler(seed, "order_id")
    line_sampler = DeterministicSampler(seed, "order_item_id")
    selected_lines = lines.rows.filter(col("order_item_id") <= count)
    detail_columns = {
        "quantity": profile.quantity(line_sampler),
        "unit_price_at_order": scale_price(
            col("unit_price"), profile.sample_price_factor(line_sampler)
        ),
        "order_date": profile.order_date(order_sampler, as_of),
    }
    lines_with_customers = customer_sampler.draw(
        selected_lines, order_sampler.unit("buyer"), expected=count
    )
    return lines_with_customers.withColumns(detail_columns).select(ORDERS.columns)


def generate_shop(
    words: DataFrame, customers: int, products: int, lines: int, as_of: date, seed: int
) -> Shop:
    """Generate the three shop tables with the given row counts and consistent foreign keys."""
    customers_df = generate_customers(words.sparkSession, customers, as_of, seed)
    products_df = generate_products(words, products, seed)
    orders_df = materialize(
        make_order_lines(customers_df, products_df, lines, as_of, seed)
    )
    return Shop.of(customers_df, products_df, orders_df)


def synth_customers(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None, seed: int = SEED
) -> DataFrame:
    """Generate synthetic customers, using only the row count of the source table."""
    count = read_table(spark, data_dir, CUSTOMERS).count()
    return generate_customers(spark, count, date_or_today(as_of), seed)


def synth_products(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = profile.CATALOG_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Generate a catalog from the vocabulary table, with .99 prices in each category's range."""
    return generate_products(read_table(spark, data_dir, CATALOG_WORDS), count, seed)


def synth_order_lines(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None, seed: int = SEED
) -> DataFrame:
    """Generate as many order lines as the shop has, for its real customers and products."""
    shop = read_shop(spark, data_dir)
    count = shop.orders.count()
    return make_order_lines(
        shop.customers, shop.products, count, date_or_today(as_of), seed
    )


class _Vocabulary:
    """Distinct catalog words, indexed so that each category and kind has a contiguous range."""

    _KINDS = ("adjective", "noun")

    def __init__(self, words: DataFrame):
        distinct_words = words.select("category", "kind", "word").distinct()
        self._words = number_rows(
            distinct_words, distinct_words.columns, "word_no"
        ).rows
        index_range = struct(
            F.min("word_no").alias("first"), F.count("word_no").alias("size")
        )
        word_ranges = (
            self._words.groupBy("category")
            .pivot("kind", list(self._KINDS))
            .agg(index_range)
        )
        prices = words.groupBy("category").agg(
            F.min("price_low").alias("low"), F.max("price_high").alias("high")
        )
        categories = word_ranges.withColumn(
            "names", col("adjective.size") * col("noun.size")
        )
        categories = categories.filter(col("names") > 0).join(prices, "category")
        self._categories = number_rows(categories, ["category"], "category_no", start=0)

    def combinations(self) -> int:
        """Return the total number of adjective-noun pairs that share a category."""
        return self._categories.rows.agg(zeroifnull(F.sum("names"))).first()[0]

    def draw_names(self, num_attempts: int, seed: int) -> DataFrame:
        """Sample ``num_attempts`` combinations and deduplicate, keeping the lowest ``try_no``."""
        sampler = DeterministicSampler(seed, "try_no")
        samples = self._words.sparkSession.range(num_attempts).toDF("try_no")
        samples = samples.withColumn(
            "category_no", sampler.index("category", self._categories.size)
        )
        samples = lookup_join(samples, self._categories.rows, "category_no")
        for kind in self._KINDS:
            word_index = col(f"{kind}.first") + sampler.index(kind, col(f"{kind}.size"))
            words = self._words.select("word_no", "word").toDF(kind, f"{kind}_text")
            samples = lookup_join(samples.withColumn(kind, word_index), words, kind)
        name = concat_ws(" ", "adjective_text", "noun_text").alias("product_name")
        return samples.groupBy("category", "low", "high", name, *self._KINDS).agg(
            F.min("try_no").alias("try_no")
        )


def _generate_order_lines(
    spark: SparkSession, orders: int, catalog: WeightedSampler, seed: int
) -> NumberedRows:
    """Generate numbered lines, with sampled products, for the first ``orders`` orders."""
    basket_size = profile.sample_basket_size(DeterministicSampler(seed, "order_id"))
    expected_rows = int(orders * _MEAN_BASKET_SIZE)
    basket_slots = (
        spark.range(
            FIRST_ORDER_ID,
            FIRST_ORDER_ID + orders,
            1,
            estimate_num_partitions(spark, expected_rows),
        )
        .toDF("order_id")
        .withColumn("pick", explode(sequence(lit(1), basket_size)))
    )
    samples = catalog.draw(
        basket_slots,
        DeterministicSampler(seed, "order_id", "pick").unit("product"),
        expected=expected_rows,
    )
    lines = samples.groupBy("order_id", "product_id", "unit_price").agg(
        F.min("pick").alias("pick")
    )
    return number_rows(
        lines, ["order_id", "pick"], "order_item_id", expected=expected_rows
    )
