"""HTML extraction: what a page shares with its nearest neighbours on the site is not its article.

Pages of a host are put in order of their URL paths, and the lines of each are
aligned with those of the pages before and after it by longest common
subsequence.  Lines that most of these neighbours share are the site's and are
deleted.  Markup checks the outcome: marked surroundings go even if no neighbour
has them, and a marked article loses a line only if most pages of its site have
that line, since articles that stand side by side may share a sentence.

The order is cut into ranges of pages.  Each range also gets the pages beyond
its ends that its own may be compared with, so the cuts change no text.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.groups import whole_groups
from pulseboard.llm.page_text import page_lines
from pulseboard.llm.tables import read, small, stored
from pulseboard.llm.tokens import pieces
from pulseboard.llm.urls import with_address

#: Pages that are compared on each side.
NEIGHBOURS = 2
#: Pages of a range, about; and ranges at most.
RANGE, RANGES = 1000, 10_000


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """The places in ``a`` of a longest common subsequence with ``b``."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    out, link = set(), chains[-1] if chains else None
    while link:
        out.add(link[0])
        link = link[1]
    return out


def without_shared(pages: list[list[str]], marked: list[bool], asked: list[bool], common: list[list[bool]]) -> list[list[str]]:
    """The own lines of the pages that are asked for; pages are in order of their paths.

    Each is compared with the nearest pages that differ from it and from each
    other, two on each side; a line goes if more than half of them share it and,
    in a marked article, if it is ``common`` on the site.  A page without such
    neighbours keeps its lines, and so does a marked article of which nothing
    would be left.
    """
    numbers: dict[tuple[str, ...], int] = {}
    content = [numbers.setdefault(tuple(lines), len(numbers)) for lines in pages]
    out = []
    for i, own in enumerate(pages):
        if not asked[i]:
            continue
        near = []
        for step in (-1, 1) if own else ():
            j, found = i + step, {content[i]: i}
            while 0 <= j < len(pages) and len(found) <= NEIGHBOURS:
                found.setdefault(content[j], j)
                j += step
            near += [pages[j] for j in found.values() if j != i]
        votes = np.zeros(len(own), int)
        for other in near:
            votes[list(common_lines(own, other))] += 1
        left = [line for line, n, known in zip(own, votes, common[i], strict=True) if 2 * n <= len(near) or not near or (marked[i] and not known)]
        out.append(left if left or not marked[i] else own)
    return out


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "html"):
        found = [page_lines(page or "") for page in part.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*[part.column(c) for c in ("id", "url", *PLACE)], pa.array([x[0] for x in found], pa.list_(pa.string())), pa.array([x[1] for x in found], pa.bool_())],
            ["id", "url", *PLACE, "lines", "marked"],
        )


#: A page's place in the order; ``tie`` parts pages of one path.
PLACE = ("host", "path", "tie")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first place of a range, and from each of its ends inwards the nearest pages of one host that differ."""
    first, head, tail = None, {}, {}
    for batch in batches:
        for *place, content in zip(*[batch.column(c).to_pylist() for c in (*PLACE, "content")], strict=True):
            first = first or place
            if place[0] == first[0] and len(head) <= NEIGHBOURS:
                head.setdefault(content, place)
            if tail and next(iter(tail.values()))[0] != place[0]:
                tail.clear()
            tail.pop(content, None)
            tail[content] = place
            if len(tail) > NEIGHBOURS + 1:
                del tail[next(iter(tail))]
    if first:
        yield pa.RecordBatch.from_arrays([pa.array([json.dumps([first, list(head.items()), list(tail.items())[::-1]])])], ["ends"])


def _ranges(places: DataFrame) -> tuple[list[tuple], dict[tuple, list[int]]]:
    """Where each range starts, and the ranges that a page is repeated in."""
    n = min(max(1, -(-places.count() // RANGE)), RANGES)
    rows = places.repartitionByRange(n, *PLACE).sortWithinPartitions(*PLACE).mapInArrow(_ends, "ends string").collect()
    ends = sorted(json.loads(r["ends"]) for r in rows)
    repeated = defaultdict(list)
    forward = [(k, head[0][1][0], tail) for k, (_, head, tail) in enumerate(ends)]
    backward = [(k, tail[0][1][0], head) for k, (_, head, tail) in enumerate(ends)][::-1]
    for order in (forward, backward):
        beyond: list = []
        for k, host, leaving in order:
            beyond = [x for x in beyond if x[1][0] == host]
            for _, place in beyond:
                repeated[tuple(place)].append(k)
            known = {content for content, _ in leaving}
            beyond = (leaving + [x for x in beyond if x[1][0] == leaving[0][1][0] and x[0] not in known])[: NEIGHBOURS + 1]
    return [tuple(first) for first, _, _ in ends], dict(repeated)


def _dealt(ranges) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pages with their lines, in their own range (``asked``) and in those that they are repeated in."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, repeated = ranges.value
        for part in _lines(batches):
            rows, numbers, asked = [], [], []
            for row, place in enumerate(zip(*[part.column(c).to_pylist() for c in PLACE], strict=True)):
                own = max(bisect_right(starts, place) - 1, 0)
                others = [k for k in repeated.get(place, ()) if k != own]
                rows += [row] * (1 + len(others))
                numbers += [own, *others]
                asked += [True] + [False] * len(others)
            part = part.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(numbers, pa.int64()), pa.array(asked, pa.bool_())], [*part.schema.names, "range", "asked"])

    return deal


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, group in whole_groups(batches, "range", "host"):
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=group[-1] + 1))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            rows = table.slice(start, stop - start).combine_chunks()
            texts = [" ".join(x) for x in without_shared(*[rows.column(c).to_pylist() for c in ("lines", "marked", "asked", "common")])]
            rows = rows.filter(rows.column("asked")).combine_chunks()
            if len(rows):
                yield pa.RecordBatch.from_arrays([rows.column("id").combine_chunks(), rows.column("url").combine_chunks(), pa.array(texts, pa.string())], ["id", "url", "text"])


def _site_lines(places: DataFrame) -> DataFrame:
    """``host, site_lines``: hashes of the lines that most different pages of a host have; at most twice as many as a page has on average."""
    pages = places.dropDuplicates(["host", "content"])
    lines = pages.select("host", F.explode(F.array_distinct("hashes")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    # Lines of one page only are no site's, whatever the number of its pages.
    return lines.where("n > 1").join(sizes, "host").where("2 * n > pages").groupBy("host").agg(F.collect_list("line").alias("site_lines"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url and ``text``, the main text (empty if there is none).

    A null page is empty.  Pages without a host are neighbours of each other.
    Repeated pages are no evidence against each other's lines, and each has its
    own row, as have rows that repeat an id.  Other columns are ignored.
    """
    named = with_address(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))).select(
        "id", F.col("url").cast("string").alias("url"), F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), F.xxhash64("id", "html").alias("tie"), "html",
    )
    kind = pages.schema[id_col].dataType.simpleString()
    lines = f"id {kind}, url string, host string, path string, tie long, lines array<string>, marked boolean"
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    places = stored(named.mapInArrow(_lines, lines).select(*PLACE, F.xxhash64("lines").alias("content"), hashes.alias("hashes")))
    common = F.transform("lines", lambda line: F.coalesce(F.array_contains("site_lines", F.xxhash64(line)), F.lit(False)))
    ranges = pages.sparkSession.sparkContext.broadcast(_ranges(places))
    return (
        named.mapInArrow(_dealt(ranges), f"{lines}, range long, asked boolean")
        .join(small(stored(_site_lines(places))), "host", "left").withColumn("common", common).drop("site_lines")
        .repartition("range").sortWithinPartitions("range", *PLACE)
        .mapInArrow(_texts, f"id {kind}, url string, text string")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
