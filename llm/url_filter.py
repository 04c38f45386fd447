"""URL filter: domain rules first, then logistic regression on hashed character n-grams.

The regression is fitted by Spark's own library on a small labelled URL table
and scores a URL as one SQL expression over its host and path.  A URL that is
null or has no ``://`` has an empty host and path and is judged by the
regression alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table
from llm.quality_rules import let

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM = 4        # characters of an n-gram
BUCKETS = 4096  # hashed features

# verdict, host, path: a rule fits its host and all subdomains if the path starts with its path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# Words of site names that are worth reading and of those that aren't, the source of the labelled addresses.
GOOD_NAMES = """
academy animals archive art astronomy atlas birds books bridge bulletin castle chemistry children chronicle cinema
city climate coast college concert cooking council courier culture docs earth economy education energy family
festival forest garden gazette geography grammar harbour health herald history hospital island journal kitchen
language law letters library literature magazine market maths medicine mountain museum music nature news ocean
opera orchard parish physics planet poetry politics railway recipes research review river school science society
sport stories student teacher theatre times tribune university valley village weather wiki wildlife workshop
bildung garten geschichte kultur nachrichten zeitung bibliothek cuisine jardin musique voyage ciencia cocina
deporte historia noticias salud viajes
""".split()
BAD_NAMES = """
ads adserver adult bet betting bonus cams casino cheap-pills click clickbait coupons crack cracked crypto-doubler
dating doorway escort fast-cash free-download free-spins gambling giveaway hot-singles jackpot keygen linkfarm
lottery malware miracle-diet nude payday-loan phishing pills poker popup porn prize replica seo-links serials sex
slots spam spyware torrent tracker tracking viagra warez webcam winner xxx
""".split()
PREFIXES = ["", "www.", "m.", "blog.", "old.", "my."]
ENDINGS = ["com", "org", "net", "info", "biz", "edu", "io"]
PATHS = ["/en/{n}", "/de/{n}.html", "/", "/fr/{n}/", "/{name}/{n}", "/es/{n}?page=2", "/index.php", "/{n}#top", "/{name}", "", "/a/{name}.html"]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple] = RULES) -> Column:
    """The longest fitting rule as (rule, verdict), else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def features(host: Column, path: Column) -> Column:
    """Hashed buckets of the distinct character n-grams of host and path."""
    site = F.concat(F.lit("^"), host, F.lit("|"), lower_ascii(path), F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(site) - GRAM + 1, F.lit(1))),
                        lambda i: F.pmod(F.hash(F.substr(site, i, F.lit(GRAM))), F.lit(BUCKETS)))
    return F.array_distinct(grams)


def made_up_urls(names: list[str]) -> list[str]:
    """Six addresses for each name: two sites of its own and four shared with names after it.
    Prefixes, endings and paths take turns, so that they say nothing about the names."""
    urls = []
    for i, name in enumerate(names):
        near, far, last = (names[(i + step) % len(names)] for step in (1, 7, 12))
        for k, site in enumerate([name, f"{name}{i % 10}", f"{name}-{near}", f"{far}{name}", f"{last}-{name}", f"{name}{last}"]):
            n = 6 * i + k
            path = PATHS[n % len(PATHS)].format(n=37 * n + 11, name=names[(i + 5) % len(names)])
            urls.append(f"http://{PREFIXES[(i + k) % len(PREFIXES)]}{site}.example.{ENDINGS[n % len(ENDINGS)]}{path}")
    return urls


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled URL table: url, and 1.0 for one to block."""
    rows = [(u, 0.0) for u in made_up_urls(GOOD_NAMES)] + [(u, 1.0) for u in made_up_urls(BAD_NAMES)]
    return spark.createDataFrame(rows, "url string, label double")


def fit_url_model(labelled: DataFrame) -> tuple[float, list[float]]:
    """Intercept and bucket weights fitted on (url, label); the table must be small."""
    grams = labelled.select("label", features(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"))
    buckets = F.sequence(F.lit(0), F.lit(BUCKETS - 1))
    dense = let(F.col("grams"), lambda found: F.transform(buckets, lambda b: F.array_contains(found, b).cast("double")))
    rows = grams.select("label", array_to_vector(dense).alias("features")).coalesce(1)
    model = LogisticRegression(regParam=0.001, maxIter=50, standardization=False).fit(rows)
    return float(model.intercept), [float(w) for w in model.coefficients]


def block_score(host: Column, path: Column, model: tuple[float, list[float]]) -> Column:
    """Log-odds that the URL is to be blocked."""
    intercept, weights = model
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    return F.aggregate(features(host, path), F.lit(intercept), lambda total, b: total + F.get(table, b))


def judge_urls(pages: DataFrame, model: tuple[float, list[float]], rules: list[tuple] = RULES,
               url: str = "url") -> DataFrame:
    """Host, path, fitting rule, model score and verdict of every row; columns of
    ``pages`` stay together in the struct ``page``."""
    row = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("page"))
    row = row.withColumn("host", host_of(row[f"page.`{url}`"])).withColumn("path", path_of(row[f"page.`{url}`"]))
    row = row.withColumn("fit", rule_of(F.col("host"), F.col("path"), rules))
    row = row.withColumn("score", block_score(F.col("host"), F.col("path"), model))
    judged = F.when(F.col("score") > 0, "block").otherwise("allow")
    return row.select("page", "host", "path", F.col("fit.rule").alias("rule"),
                      F.coalesce("fit.verdict", judged).alias("verdict"), "score")


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(labelled_urls(spark))
    return judge_urls(pages, model).select("page.page_id", "host", "path", "rule", "verdict", "score")
