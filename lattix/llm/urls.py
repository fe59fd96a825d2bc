"""URL filter: written rules first, else the labelled purity of the page's path template.

Paths of a host form a tree.  Runs of digits, and segments under which a node
has many different children, become wildcards, so that a template such as
``/en/*`` stands for all its pages.  Each template is judged by the share of
good pages among its labelled ones.  A branch whose share does not differ from
that of the branch above it by more than chance is merged into it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.llm.tables import store
from lattix.session import table_path

#: A segment is variable if its node has so many children, with so few pages each.
MANY_CHILDREN, PAGES_EACH = 20, 4
#: Standard errors by which a branch has to differ from the one above to stand alone.
DISTINCT = 3.0
#: Labelled pages that the overall share counts for, and the least share that passes.
PRIOR, PURITY = 20.0, 0.5

#: (host and path, verdict): a rule fits its host and all subdomains below its path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; else null."""
    fits = None
    for text, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, _, below = text.partition("/")
        fit = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        found = F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = fits.when(fit, found) if fits is not None else F.when(fit, found)
    return fits if fits is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def shape_of(path: Column) -> Column:
    """The path with runs of digits as wildcards."""
    return F.regexp_replace(path, "[0-9]+", "*")


def template_tree(pages: DataFrame) -> DataFrame:
    """Each path shape of a host, its template, and ``good`` and ``labelled`` pages of the branch it is judged by.

    ``pages`` has host, path and ``good`` (1, 0, or null if not labelled).  The
    tree grows by a level at a time, down to where a branch has one shape left.
    """
    shapes = pages.groupBy("host", shape_of(F.col("path")).alias("shape")).agg(
        F.count("*").alias("_pages"), F.coalesce(F.sum("good"), F.lit(0)).alias("_own_good"), F.count("good").alias("_own_labelled")
    )
    tree = shapes.withColumns({"template": F.lit(""), "good": F.lit(0).cast("bigint"), "labelled": F.lit(0).cast("bigint")})
    segments, finished, level = F.split("shape", "/"), [], 1
    while True:
        judged = store(_judged(tree).withColumn("_last", (F.col("_shapes") == 1) | (F.size(segments) <= level)), "url_tree")
        rest = F.slice(segments, level + 1, F.greatest(F.size(segments) - level, F.lit(0)))
        whole = F.concat_ws("/", F.array_insert(rest, 1, F.col("template")))
        finished.append(judged.filter("_last").select("host", "shape", whole.alias("template"), "good", "labelled"))
        tree = judged.filter("NOT _last").drop("_last", "_shapes")
        if tree.isEmpty():
            return reduce(DataFrame.unionAll, finished)
        tree = _one_level_down(tree, F.get(segments, F.lit(level)))
        level += 1


def _judged(tree: DataFrame) -> DataFrame:
    """Judges each branch by its own pages if they differ from those above by more than chance."""
    branches = tree.groupBy("host", "template").agg(
        F.count("*").alias("_shapes"), F.sum("_own_good").alias("_g"), F.sum("_own_labelled").alias("_l")
    )
    above, own = F.try_divide("good", "labelled"), F.try_divide("_g", "_l")
    error = F.sqrt(F.try_divide(F.greatest(above * (1 - above), F.lit(0.01)), F.col("_l")))
    alone = (F.col("labelled") == 0) | (F.abs(own - above) > DISTINCT * error)
    alone = F.coalesce(alone & (F.col("_l") > 0), F.lit(False))
    chosen = {"good": F.when(alone, F.col("_g")).otherwise(F.col("good")), "labelled": F.when(alone, F.col("_l")).otherwise(F.col("labelled"))}
    return tree.join(branches, ["host", "template"]).withColumns(chosen).drop("_g", "_l")


def _one_level_down(tree: DataFrame, segment: Column) -> DataFrame:
    """Adds the next segment to each template, as a wildcard where it is variable."""
    tree = tree.withColumn("_segment", segment)
    children = tree.groupBy("host", "template", "_segment").agg(F.sum("_pages").alias("_n"))
    wide = children.groupBy("host", "template").agg(F.count("*").alias("_children"), F.sum("_n").alias("_n"))
    wide = wide.filter((F.col("_children") >= MANY_CHILDREN) & (F.col("_n") < PAGES_EACH * F.col("_children")))
    tree = tree.join(wide.select("host", "template", F.lit("*").alias("_wild")), ["host", "template"], "left")
    return tree.withColumn("template", F.concat_ws("/", "template", F.coalesce("_wild", "_segment"))).drop("_wild", "_segment")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """A verdict for every page: its longest rule's, else its template's.

    ``pages`` has page_id, url and ``good`` (1 or 0 where a page is labelled,
    else null).  A url that is null or has no ``://`` has an empty host and
    path, which form a template of their own.  A template without labelled
    pages, on a host without any, has the overall share of good pages.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    tree = template_tree(pages)
    share = pages.agg(F.coalesce(F.avg("good"), F.lit(1.0)).alias("_share"))
    tree = tree.join(F.broadcast(share))
    purity = (F.coalesce("good", F.lit(0)) + PRIOR * F.col("_share")) / (F.col("labelled") + PRIOR)
    rejected = tree.filter(purity < PURITY).select("host", "shape", F.lit("block").alias("_judged"))
    found = rule_of(F.col("host"), F.col("path"), rules)
    judged = pages.withColumn("shape", shape_of(F.col("path"))).join(rejected, ["host", "shape"], "left").withColumn("_rule", found)
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "_judged", F.lit("allow")).alias("verdict"),
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's url; a page is labelled if the document that it shows is.

    The number in a page's path is the id of its document.  Good is a document
    of good quality that is not toxic, by all of its labels.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    good = F.when(F.col("quality").isNull() & F.col("toxic").isNull(), None).otherwise(
        (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    )
    labels = labels.filter("doc_id >= 0").groupBy(F.col("doc_id").alias("_doc")).agg(F.min(good.cast("int")).alias("good"))
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url")
    number = F.expr("try_cast(nullif(regexp_extract(url, '://[^?#]*/([0-9]+)', 1), '') as bigint)")
    # Urls without a number find no label; negative numbers spread them over the join's tasks.
    none = -1 - F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 40))
    return judge_urls(pages.withColumn("_doc", F.coalesce(number, none)).join(labels, "_doc", "left"))
