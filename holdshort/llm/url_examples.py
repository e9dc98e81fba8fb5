"""A small labelled URL dataset for teams that have no labelled URLs of their own yet.

The URLs are synthetic, generated from two word lists, and are not meant to refer to real sites.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    lit,
    lower,
    pmod,
    split,
    when,
    xxhash64,
)

# Words typical of gambling, adult, pharmacy, advertising, spam and piracy sites.
UNWANTED_WORDS = """
    casino poker slots bets betting jackpot roulette lotto bonus win prize
    adult porn xxx escort sexy nude hookup cams
    pills viagra pharma steroids cheap replica loans payday
    ads adserver track tracker click banner popup affiliate
    spam farm backlinks scam phish free warez crack keygen torrent
""".split()
# Words typical of reference, news, education, community and hobby sites.
ORDINARY_WORDS = """
    library museum archive university school college research science history physics
    news daily herald journal gazette weather health nature theatre northern southern
    docs wiki manual learn tutorial handbook information education foundation institute
    city council community forum garden kitchen recipes travel hiking railway
    music poetry author reading chess software engineering translation anthology other
""".split()
_SUBDOMAINS = ("", "", "www.", "m.", "blog.", "en.")
_DOMAINS = (".example.com", ".example.org", ".example.net", ".example", ".test")
_SECTIONS = ("", "/en", "/de", "/fr", "/es", "/page", "/2021/05")
_PATH_SUFFIXES = ("", "/", ".html")


def generate_starter_urls(spark: SparkSession, num_rows: int = 3000) -> DataFrame:
    """Generate `url` and `blocked` rows, a third of which use unwanted words and are blocked.

    Half of the allowed URLs use random tokens, so the model does not learn to block unknown names.
    """

    def hash_row_id(salt: str) -> Column:
        return xxhash64("id", lit(salt))

    def choose(options: tuple[str, ...] | list[str], salt: str) -> Column:
        return split(lit("|".join(options)), r"\|")[
            pmod(hash_row_id(salt), len(options))
        ]

    def choose_word(salt: str) -> Column:
        random_token = lower(
            conv(pmod(hash_row_id(salt), 36**4).cast("string"), 10, 36)
        )
        candidates = (
            choose(UNWANTED_WORDS, salt),
            choose(ORDINARY_WORDS, salt),
            random_token,
        )
        return array(*candidates)[col("id") % 3]

    page_id = pmod(hash_row_id("number"), 100_000).cast("string")
    second_word = concat(choose(("-", "-", ""), "joint"), choose_word("second"))
    url = concat(
        lit("https://"),
        choose(_SUBDOMAINS, "subdomain"),
        choose_word("first"),
        when(pmod(hash_row_id("words"), 3) > 0, second_word).otherwise(""),
        choose(_DOMAINS, "domain"),
        choose(_SECTIONS, "section"),
        lit("/"),
        when(pmod(hash_row_id("leaf"), 4) > 0, page_id).otherwise(choose_word("leaf")),
        choose(_PATH_SUFFIXES, "ending"),
    )
    return spark.range(num_rows).select(
        url.alias("url"), (col("id") % 3 == 0).alias("blocked")
    )
