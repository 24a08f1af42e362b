"""Word lists for generating synthetic customer and product names."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.schema import CATALOG_WORDS
from tillwise.session import create_local_dataframe

# Names are built by concatenating one syllable from each list.
FIRST_NAME_PARTS = (
    "Al Bel Cor Dar El Fen Gal Hel Is Jor Kel Lor Mar Nor Os Per Ros Sel Tam Vin".split(),
    "a an ara en ia ik ina is o on ora us".split(),
)
LAST_NAME_PARTS = (
    "Ash Birch Clay Dun Elder Fair Glen Haw Kings Lang Mill North Oak Red Stan Thorn".split(),
    "bury by combe croft dale field ford ham ley more ton wick".split(),
)
COUNTRY_NAME_PARTS = (
    "Ard Brev Cald Dorn Esk Fald Grev Hald Irn Korv".split(),
    "avia enia land mark oria".split(),
)
# RFC 2606 reserves these domains for examples, so synthetic addresses never reach a real inbox.
MAIL_DOMAINS = ("example.com", "example.net", "example.org")

# Default vocabulary: adjectives, nouns and price range per category.
_CATALOG = {
    "Bakeware": (
        "Enamel Fluted Copper Deep Rustic",
        "Tin Tray Whisk Sieve Mould Rack",
        4,
        45,
    ),
    "Bath": (
        "Waffle Linen Cedar Quilted Striped",
        "Towel Robe Caddy Curtain Brush Stool",
        5,
        80,
    ),
    "Cycling": (
        "Alloy Gravel Touring Padded Urban",
        "Pump Saddle Bell Pannier Lock Tyre",
        8,
        140,
    ),
    "Lighting": (
        "Brass Opal Paper Linear Smoked",
        "Sconce Pendant Shade Bulb Spot Torch",
        7,
        260,
    ),
    "Puzzles": (
        "Wooden Giant Travel Pocket Junior",
        "Jigsaw Maze Cube Tangram Chess Dice",
        3,
        35,
    ),
    "Sailing": (
        "Braided Coastal Teak Offshore Canvas",
        "Rope Cleat Fender Oar Buoy Sail",
        11,
        320,
    ),
}


def built_in_vocabulary(spark: SparkSession) -> DataFrame:
    """Return the default vocabulary in the ``catalog_words`` schema, enough for 180 products."""
    rows = [
        (category, kind, word, low, high)
        for category, (adjectives, nouns, low, high) in _CATALOG.items()
        for kind, words in (("adjective", adjectives), ("noun", nouns))
        for word in words.split()
    ]
    return create_local_dataframe(spark, rows, CATALOG_WORDS.struct)
