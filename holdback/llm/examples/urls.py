"""Synthetic URLs labelled as blocked or allowed for a training corpus."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from holdback.llm.columns import create_literal_df

# Keywords for gambling, adult, pharmacy spam, advertising, piracy and get-rich-quick sites.
_BLOCKED_TOPICS = (
    "casino poker slots bet bets betting jackpot roulette gambling lotto win bonus",
    "adult porn xxx sex escort nude erotic camgirls hookup fetish",
    "pills viagra cialis cheap meds steroids slimming replica",
    "ads adserver track tracker popup banners clicks spam backlinks farm affiliate",
    "warez torrent crack keygen pirate nulled",
    "payday loans cash forex prize giveaway rich",
)
# Keywords for news, education, computing, health, leisure and public sector sites.
_ALLOWED_TOPICS = (
    "news daily times herald journal report world weather politics business sport",
    "university school library science history research wiki learn alphabet books museum",
    "docs code developer software linux windows manual forum guide data tutorial",
    "health clinic medicine therapy family education nature garden farm animals",
    "recipes kitchen travel music film art photo theatre roads soundtrack winter",
    "council city county essex sussex government law community charity better",
)
# Topic-neutral words used in both classes.
_COMMON_WORDS = "the my best top free online web site hub now get and for".split()
_SUBDOMAINS = ("", "www.", "m.", "blog.")
_DOMAINS = ("example.com", "example.org", "example.net")
_PATH_PREFIXES = ("", "en/", "de/", "fr/", "es/")


def generate_url_examples(
    spark: SparkSession, pairs: int = 600, seed: int = 0
) -> DataFrame:
    """Generate rows with a ``url`` and its ``blocked`` label.

    URLs are generated in pairs that differ only in their topic keywords, so no other part of a URL
    correlates with the label.
    """
    rng, rows = Random(seed), []
    for _ in range(pairs):
        common_word = rng.choice(_COMMON_WORDS)
        name_template = rng.choice(
            ["{0}{1}", "{0}-{1}", common_word + "{0}", "{0}" + common_word]
        )
        host = f"{rng.choice(_SUBDOMAINS)}{name_template}.{rng.choice(_DOMAINS)}"
        path = f"{rng.choice(_PATH_PREFIXES)}{{2}}-{common_word}-{{3}}{rng.choice(['', '.html'])}"
        for blocked, topics in ((True, _BLOCKED_TOPICS), (False, _ALLOWED_TOPICS)):
            keywords = rng.sample(rng.choice(topics).split(), 4)
            rows.append(
                {"url": f"https://{host}/{path}".format(*keywords), "blocked": blocked}
            )
    return create_literal_df(spark, rows, "url string, blocked boolean")
