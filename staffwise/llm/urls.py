"""Judging web addresses before their pages are read: fixed rules first, then a classifier.

The classifier is a logistic regression on hashed character n-grams of host and path. It learns from a
small table of labelled addresses, so it knows the vocabulary of gambling, advertising, adult and other
spam sites wherever it turns up in a name, and lets unknown names pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.llm.frames import add_columns
from staffwise.llm.words import BASE, grams, mix

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 20
BASE_SCORE = -2.0
TELLING = 4

# A host, with its subdomains, and the start of a path; the longest rule that fits an address decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Made-up addresses, labelled by what their names promise. Each is learnt with all of the endings, which are
# common everywhere and so tell nothing.
ENDINGS = ("", "/", "/en/1204.html", "/de/88/", "/fr/5102", "/es/7.html")
WANTED = """
www.city-library.example
news.morning-post.example/2024/05/elections
docs.pyframework.example/tutorial/install
blog.gardenlife.example
www.state-university.example/research/physics
museum.oldtown.example/exhibitions
weather.northcoast.example/forecast
m.cookingschool.example/recipes/bread
www.parliament.example/debates
history-society.example/articles
forum.woodworking.example/topic
wiki.openscience.example/Photosynthesis
www.childrens-hospital.example/contact.html
travel.mountainhut.example/huts
journal.linguistics.example/volume
shop.secondhandbooks.example
www.chessclub.example/lessons
blog.anotherthing.example
m.therapist-network.example
orchestra.riverside.example/concerts
www.statistics-office.example/tables
maps.hikingtrails.example
letters.poetry.example
robotics-lab.example/papers
www.birdwatching.example
blog.motherhood.example
theatre.example
www.nationalpark.example/visit
farmersmarket.example/vegetables/carrots
m.trackandfield.example/results
adoption.animalshelter.example/cats
www.pharmacology-institute.example/studies
winter-sports.example/skiing
betterhousing.example/advice
freedom-of-speech.example/essays
www.cheapflights-comparison.example/routes
adults-education.example/evening-classes
""".split()
UNWANTED = """
www.best-casino.example
casino-royal.example/slots
m.online-casino.example
mega-casino-bonus.example/jackpot
poker-bonus.example
online-poker.example/cash
www.poker-jackpot.example
sports-bets.example
bets-online.example
m.live-bets.example
free-spins.example/slots
free-slots.example
free-porn.example
free-viagra.example
cheap-viagra.example
www.viagra-online.example/order
diet-pills.example/buy
www.pills-online.example
m.buy-pills.example
cheap-pharma.example
cheap-watches.example
ads-network.example
ads-popup.example/redirect
m.ads-server.example/click
www.banner-ads.example/pixel
popup-tracker.example
click-track.example/pixel
www.track-server.example
track-popup.example
adult-videos.example
www.adult-chat.example/live
m.adult-dating.example
porn-videos.example
xxx-porn.example
xxx-videos.example/pics
hot-xxx.example
spam-links.example
www.seo-spam.example/backlinks
spam-blog.example
link-farm.example
seo-farm.example
www.backlink-farm.example/links
payday-loans.example/apply
quick-loans.example/now
m.loans-online.example
warez-download.example/crack
warez-crack.example
www.keygen-warez.example
""".split()


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of the address in a column; both empty without a `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of `rules` that fits, or null. Each is a host, which stands for its subdomains too, and
    the start of a path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        is_site = (host == site) | host.endswith(f".{site}")
        found = F.when(is_site & path.startswith(slash + start), rule).otherwise(found)
    return found


def features(addresses: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every address's character n-grams, and the address that each belongs to."""
    sizes = np.array([len(a) for a in addresses], np.int64)
    signs = np.frombuffer("".join(addresses).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    bucket, owner = [], []
    for n in GRAMS:
        runs, edges = grams(mix((signs + np.uint64(1)) * BASE), first, n)
        bucket.append((runs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        owner.append(np.repeat(np.arange(len(addresses)), np.diff(edges)))
    return np.concatenate(bucket), np.concatenate(owner)


@dataclass
class AddressScorer:
    """N-gram weights and the score of an address without any known one, on the logistic scale."""

    weights: np.ndarray
    base: float

    def scores(self, addresses: Sequence[str]) -> np.ndarray:
        """Each address's chance of being unwanted."""
        bucket, owner = features(addresses)
        total = np.bincount(owner, self.weights[bucket], len(addresses)) + self.base
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(addresses: Sequence[str], unwanted: np.ndarray, rounds: int = 1000, restraint: float = 2e-4, least: int = 3 * len(ENDINGS)) -> AddressScorer:
    """Fit the scorer to labelled addresses (host and path), by gradient descent on the logistic loss.

    An n-gram is learnt if `least` addresses share it, as others tell one address and not a kind, and if it
    is several times as frequent in one class as in the other. `restraint` keeps weights small. The base
    score isn't learnt: an address of which nothing is known is wanted.
    """
    model = AddressScorer(np.zeros(1 << BUCKET_BITS), BASE_SCORE)
    bucket, owner = np.unique(features(addresses), axis=1)
    bad = np.bincount(bucket, unwanted[owner]) / max(unwanted.sum(), 1)
    good = np.bincount(bucket, 1 - unwanted[owner]) / max((1 - unwanted).sum(), 1)
    telling = (np.bincount(bucket) >= least) & (np.maximum(bad, good) >= TELLING * np.minimum(bad, good))
    bucket, owner = bucket[telling[bucket]], owner[telling[bucket]]
    known, place = np.unique(bucket, return_inverse=True)
    weights = np.zeros(len(known))
    for _ in range(rounds):
        total = np.bincount(owner, weights[place], len(addresses)) + model.base
        error = unwanted - 1 / (1 + np.exp(-total))
        weights += 0.02 * (np.bincount(place, error[owner], len(known)) - restraint * len(addresses) * weights)
    model.weights[known] = weights
    return model


def judged(pages: DataFrame, model: AddressScorer, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `score` and `verdict` (allow or block) of each address.

    The longest fitting rule decides; without one, the address is blocked if its score reaches 0.5. A null
    address has neither host nor path and is allowed. Columns named like the added ones are replaced.
    `rules` become part of the query plan and suit short lists.
    """
    host, path = host_and_path(url)
    added = ["host", "path", "rule", "score", "verdict"]
    rows = pages.drop(*(c for c in added if c != url)).withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("_address", F.concat("host", "path"))
    shared = pages.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.base))

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        return {"score": AddressScorer(*shared.value).scores(batch.column("_address").to_pylist())}

    scored = add_columns(rows, T.StructType([T.StructField("score", T.DoubleType())]), make, "_address").drop("_address")
    of_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None))
    return scored.withColumn("verdict", F.coalesce(of_rule, F.when(F.col("score") >= 0.5, "block").otherwise("allow")))


def default_scorer() -> AddressScorer:
    """The scorer that the labelled addresses of this module teach."""
    addresses = [address + ending for address in WANTED + UNWANTED for ending in ENDINGS]
    return train(addresses, np.repeat([0.0, 1.0], [len(WANTED) * len(ENDINGS), len(UNWANTED) * len(ENDINGS)]))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to read each stored page, told by its address alone."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judged(pages, default_scorer()).select("page_id", "host", "path", "rule", "verdict", "score")
