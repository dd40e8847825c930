"""Extract the main text of web pages, using what the pages of a host share.

A page is cut into blocks of text.  Markup settles most of them: an article element is
kept; menus, footers, adverts, forms and the like go.  For the rest, a suffix array over
the words of all pages of a host finds long runs that occur on several distinct pages.
Such runs are boilerplate; unique runs stay.

The suffix array is spread by content: suffixes that begin with the same words meet in
one task, whichever pages they are from, so neither the size of a host nor the way its
pages are stored matters.  Where many pages of a batch share a run, a few of them are
sent to stand for it; the others know already that it is shared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.exchange import bucket_count, for_each_bucket, packed, packed_schema
from tidewater.llm.word_hashes import hash_words, mix, run_hashes, text_groups
from tidewater.sources.tables import fresh_dir

RUN = 8  # words
_RUNS = {"run": np.uint64, "page": np.int64, "role": np.uint8}
# Roles of a page that holds a run: it only counts, it asks whether the run is shared, or it knows that.
_COUNTS, _ASKS, _KNOWS = 0, 1, 2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))
_APART = frozenset("aside footer nav".split())
_NEVER_MAIN = frozenset("aside button dialog fieldset footer form head menu nav select".split())
_IN_HEAD = frozenset("base basefont bgsound head link meta noframes title".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Words in class names, ids and roles of elements beside the main text.
_BESIDE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
    "menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe".split())
# Words that such names are combined with.  Inside an article a name counts only if it has no
# other words: related-posts is beside the text, related-work is a section of it.
_CONTAINERS = frozenset(
    "area articles bar block box button buttons container form icons inner items left links list message outer posts right "
    "section slot stories thread top widget widgets wrap wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Such names tell what is inside or next to an element, not what it is: has-sidebar, no-comments.
_ABOUT_OTHERS = re.compile(r"(?<!\S)(?:has|with|no|without)[-_]\S*")

MAIN, OPEN = 1, 0
# How far an element is beside the main text: an article inside is text again if only marked.
_TEXT, _MARKED, _OUT = 0, 1, 2


def _named_beside(attributes: str, in_main: bool = False) -> bool:
    if "=" not in attributes:
        return False
    names = _ABOUT_OTHERS.sub("", " ".join(filter(None, (g for m in _NAMES.findall(attributes) for g in m))).lower())
    for name in names.split() if in_main else [names]:
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words & _BESIDE and not (in_main and words - _BESIDE - _CONTAINERS):
            return True
    return False


def _beside(tag: str, attributes: str, outer: int, in_main: bool) -> int:
    """How far an element is beside the main text, given that of the element around it.

    Layout wrappers are often named after a sidebar or lie in a form, so an article or main
    element inside counts.  An article that is itself named a comment or advert doesn't.
    """
    if outer == _OUT or tag in _APART:
        return _OUT
    if tag in _MAIN:
        return _MARKED if outer and tag == "article" and _named_beside(attributes) else _TEXT
    if outer or tag in _NEVER_MAIN or (tag == "header" and not in_main):
        return _MARKED
    if tag in ("html", "body") or in_main and tag in _HEADINGS:
        return _TEXT
    return _MARKED if _named_beside(attributes, in_main) else _TEXT


def text_blocks(html: str) -> list[tuple[int, str]]:
    """The blocks of a page that markup doesn't rule out, each in the main element or open."""
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, int, bool]] = [("", _TEXT, False)]  # tag, beside the text, in the main element

    def close() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((MAIN if stack[-1][2] else OPEN, text))

    for token in _TOKEN.finditer(html):
        whole = token[0]
        if whole[0] != "<" or whole == "<":
            if stack[-1][0] == "head" and not whole.isspace():
                stack.pop()
            if not stack[-1][1]:
                parts.append(unescape(whole))  # a reference never reaches over a tag
            continue
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if stack[-1][1] and not token[2] and tag not in _IN_HEAD:  # the end tag of head is optional
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "head":
                    close()
                    del stack[depth:]
                    break
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in _INLINE:
            close()
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in _VOID and not (tag in _INLINE and "=" not in token[4]) and not token[4].endswith("/"):
            if tag in ("p", "li") and stack[-1][0] == tag:
                stack.pop()
            _, beside, main = stack[-1]
            stack.append((tag, _beside(tag, token[4], beside, main), main or tag in _MAIN))
    close()
    return blocks


def _page_runs(group: list[bytes], hosts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of some texts: a hash of the host and the next ``RUN`` words, its text, and whether the run stays in it."""
    words, bounds = hash_words(group)
    owner = np.repeat(np.arange(len(group)), np.diff(bounds))
    runs, whole = run_hashes(words, bounds, RUN)
    return mix(runs + hosts[owner]), owner, whole


def _by_run(run: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted order of some suffixes, and where a new run and a new page of a run begin in it."""
    order = np.lexsort((page, run))
    new_run, new_page = np.ones(len(run), dtype=bool), np.ones(len(run), dtype=bool)
    new_run[1:] = run[order][1:] != run[order][:-1]
    new_page[1:] = new_run[1:] | (page[order][1:] != page[order][:-1])
    return order, new_run, new_page


def shared_runs(blocks: DataFrame, min_pages: int) -> DataFrame:
    """The runs of each page without a main element that ``min_pages`` pages of its host share: (page, runs).

    A page can have several rows.
    """
    buckets = bucket_count(blocks)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, hosts = batch["page"].to_numpy(), batch["host"].to_numpy().view(np.uint64)
            asks, done = np.array(batch["asks"].to_pylist(), dtype=bool), 0
            for group in text_groups(batch["open"]):
                run, owner, whole = _page_runs(group, hosts[done:done + len(group)])
                run, owner = run[whole], owner[whole] + done
                done += len(group)
                order, new_run, new_page = _by_run(run, pages[owner])
                order, new_run = order[new_page], new_run[new_page]
                if not len(order):
                    continue
                run, page, ask = run[order], pages[owner[order]], asks[owner[order]]
                first = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
                known = np.arange(len(run)) - first >= min_pages
                sent = ask | ~known
                run, page, known, ask = run[sent], page[sent], known[sent], ask[sent]
                to = np.where(known, mix(page.view(np.uint64)), run) % np.uint64(buckets)
                yield packed(to.astype(np.int32), {
                    "run": run, "page": page, "role": np.where(known, _KNOWS, np.where(ask, _ASKS, _COUNTS)).astype(np.uint8)})

    def look_up(run: np.ndarray, page: np.ndarray, role: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, new_run, new_page = _by_run(run, page)
        run, page, role, number = run[order], page[order], role[order], np.cumsum(new_run) - 1
        shared = (role == _KNOWS) | ((role == _ASKS) & (np.bincount(number, new_page)[number] >= min_pages))
        run, page = run[shared], page[shared]
        order = np.argsort(page, kind="stable")
        found, first = np.unique(page[order], return_index=True)
        parts = [part.tobytes() for part in np.split(run[order], first[1:])][:len(found)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(parts, pa.binary())], ["page", "runs"])

    return for_each_bucket(blocks.mapInArrow(index, packed_schema(_RUNS)), _RUNS, look_up, "page long, runs binary")


def _without_runs(texts: pa.Array, hosts: pa.Array, shared: pa.Array) -> pa.Array:
    """Blocks of text, a line each, without the words in shared runs; lines without words go."""
    out, hosts, shared = [], hosts.to_numpy().view(np.uint64), shared.to_pylist()
    for group in text_groups(texts):
        done = len(out)
        runs, owner, whole = _page_runs(group, hosts[done:done + len(group)])
        bounds = np.searchsorted(owner, np.arange(len(group) + 1))
        for k, text in enumerate(group):
            if not shared[done + k]:
                out.append(text.decode())
                continue
            here = slice(bounds[k], bounds[k + 1])
            starts = np.flatnonzero(whole[here] & np.isin(runs[here], np.frombuffer(b"".join(shared[done + k]), np.uint64)))
            covered, at, kept = np.zeros(bounds[k + 1] - bounds[k], dtype=bool), 0, []
            for step in range(RUN):
                covered[starts + step] = True
            for line in text.decode().split("\n"):
                words = line.split(" ")
                unique = [w for w, c in zip(words, covered[at:at + len(words)], strict=True) if not c]
                at += len(words)
                if unique:
                    kept.append(" ".join(unique))
            out.append("\n".join(kept))
    return pa.array(out, pa.string())


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                      min_pages: int = 3) -> DataFrame:
    """One row per page: its id, url and ``text``, blocks joined by line feeds, empty if the page has none.

    A page with text in an article or main element keeps that.  Any other page keeps its
    open blocks, without the runs of words that ``min_pages`` pages of its host share.

    A null page has no text; pages without a url are compared with each other.  Repeated
    rows each give a row, but count as one page.  Other columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.xxhash64(host).alias("host"),
                        F.xxhash64(page_id, url, html).alias("page"), F.col(html).cast("string").alias("html"))
    names = ["page_id", "url", "host", "page"]
    schema = rows.select(*names, F.col("html").alias("main"), F.col("html").alias("open")).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_blocks(html.as_py() or "") for html in batch["html"]]
            main, open_ = (["\n".join(text for kind, text in blocks if kind == wanted) for blocks in found] for wanted in (MAIN, OPEN))
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names), pa.array([text or None for text in main], pa.string()), pa.array(open_, pa.string())],
                [*names, "main", "open"])

    # Read twice below; parsing costs far more than storing the texts.
    parsed = fresh_dir(pages.sparkSession, "pages")
    rows.mapInArrow(parse, schema).write.parquet(parsed)
    blocks = pages.sparkSession.read.schema(schema).parquet(parsed)
    shared = shared_runs(blocks.where("open != ''").select("page", "host", "open", F.col("main").isNull().alias("asks")), min_pages)
    unsettled = blocks.where("main IS NULL").join(shared.groupBy("page").agg(F.collect_list("runs").alias("runs")), "page", "left")
    texts = blocks.where("main IS NOT NULL").select("page_id", "url", F.col("main").alias("text")).unionByName(
        unsettled.select("page_id", "url", F.arrow_udf(_without_runs, "string")("open", "host", "runs").alias("text")))
    return texts.withColumnsRenamed({"page_id": page_id, "url": url})
