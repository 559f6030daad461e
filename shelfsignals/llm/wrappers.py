"""Main text of web pages, through a wrapper inferred for each host.

A wrapper is a union-free expression over a host's markup: elements in order, each once, optional
or repeated, with slots where text stands. It is inferred by aligning page after page: elements that
one page lacks become optional, neighbours that repeat become one repeated element. Its slots then
tell which places of the host's pages can hold an article, and each page is read by its own layout.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsignals.llm.common import saved
from shelfsignals.llm.tokens import slices

TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b.*?(?:</(?P=raw)[^>]*>|\Z)"""
                 r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
                 r"""|<[!?/][^>]*(?:>|\Z)|<[a-z/!?][^<]*\Z|</?\Z""", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that only mark up text inside a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements, and words in class, id or role, that hold no article text.
NOISE = frozenset("aside button dialog footer form header menu nav select svg".split())
NOISE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disclaimer footer header menu modal nav navbar navigation newsletter notice popup "
                        "promo related share sharing sidebar social sponsor sponsored subscribe widget".split())
ARTICLE = ("article", "main")
#: Elements that hold the article whatever their class, id or role say about the page.
FRAME = frozenset(("html", "body", *ARTICLE))


#: Elements told apart around a block; those further inside count as one, which bounds a wrapper's depth.
DEPTH = 100


def path_of(steps: list[str]) -> str:
    """The path of these nested elements.

    The elements below ``DEPTH`` share a step, which stands for the first of them that decides about the
    text: one without article text, else an article element, else any.
    """
    if len(steps) > DEPTH:
        deep = steps[DEPTH:]
        telling = [s for s in deep if s[0] == "!"] or [s for s in ARTICLE if s in deep] or deep
        steps = [*steps[:DEPTH], telling[0]]
    return "/".join(steps)


def blocks(page: str | None) -> list[tuple[str, str]]:
    """Text blocks of a page in order, each with the path of the elements around it.

    A path step is the element's name, with ``!`` before it if the element holds no article text.
    White space is one space, character references are decoded, cut-off tags are ignored. A block goes
    on after an inline element without article text, such as a share link, that interrupts it.
    """
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, str, list[str]]] = []  # name, path step, text of the block it interrupts
    text: list[str] = []

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            out.append((path_of([step for _, step, _ in stack]), block))
        text.clear()

    def close(k: int) -> None:
        while len(stack) > k:
            flush()
            text.extend(stack.pop()[2])

    at = 0
    page = page or ""
    for m in TAG.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        inline = name in INLINE
        # Inside an inline element on the stack, others of its name count too, so that each end tag finds its own.
        if not name or inline and not any(e[0] == name for e in stack) and not stack_noise(m["more"]):
            continue
        if name in VOID:
            text.append(" ")
            if name == "hr":
                flush()
            continue
        if m["end"]:
            if not inline:
                flush()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    close(k)
                    break
            continue
        held: list[str] = []
        if inline:
            held = text[:]
            text.clear()
        else:
            flush()
            k = len(stack) - 1
            while k >= 0 and stack[k][0] in INLINE:
                k -= 1
            if k >= 0 and (stack[k][0] == "p" or stack[k][0] == name and name in ("li", "dt", "dd", "tr", "td", "option")):
                close(k)
                flush()
        if m["more"].rstrip().endswith("/"):
            text.extend(held)
        else:
            noise = name in NOISE or name not in FRAME and stack_noise(m["more"])
            stack.append((name, f"!{name}" if noise else name, held))
    text.append(page[at:])
    close(0)
    flush()
    return out


def stack_noise(attributes: str) -> bool:
    """Whether an element's class, id or role names something other than the article."""
    return bool(attributes) and any(
        word in NOISE_WORDS for m in NAMED.finditer(attributes)
        for word in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()))


# A wrapper is a list of elements [name, optional, repeated, has text, elements inside].


def shape(found: list[tuple[str, str]]) -> list:
    """The wrapper of a single page."""
    top: list = []
    for path, _ in found:
        inside = top
        for step in path.split("/") if path else []:
            if not inside or inside[-1][0] != step or inside[-1][3] and step == path.rsplit("/", 1)[-1]:
                inside.append([step, False, False, False, []])
            last = inside[-1]
            inside = last[4]
        if path:
            last[3] = True
    return fold(top)


def fold(elements: list) -> list:
    """Neighbours of one name as a single repeated element."""
    out: list = []
    for name, optional, repeated, text, inside in elements:
        inside = fold(inside)
        if out and out[-1][0] == name:
            before = out[-1]
            out[-1] = [name, before[1] and optional, True, before[3] or text, align(before[4], inside)]
        else:
            out.append([name, optional, repeated, text, inside])
    return out


def align(a: list, b: list) -> list:
    """The wrapper that accepts what either accepts: mismatches become optional elements."""
    if a == b:
        return a
    out: list = []
    matcher = SequenceMatcher(None, [e[0] for e in a], [e[0] for e in b], autojunk=False)
    for kind, a0, a1, b0, b1 in matcher.get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2], x[3] or y[3], align(x[4], y[4])]
                    for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            out += [[e[0], True, *e[2:]] for e in (*a[a0:a1], *b[b0:b1])]
    return fold(out)


def slots(wrapper: list, above: str = "") -> list[str]:
    """Paths of all text slots."""
    out = []
    for name, _, _, text, inside in wrapper:
        path = f"{above}/{name}" if above else name
        out += [path] * text + slots(inside, path)
    return list(dict.fromkeys(out))


def framed(path: str, name: str) -> bool:
    """Whether a place for article text lies inside an element of that name."""
    steps = path.split("/")
    return name in steps and not any(step.startswith("!") for step in steps)


def article_slots(wrapper: list, sizes: dict[str, int]) -> tuple[list[str], list[str]]:
    """The slots that can hold article text, and the elements around them, those with most text of their own first.

    ``sizes`` has the characters seen at each path on pages without an ``article`` or ``main`` element.
    """
    clean = [""] * ("" in sizes) + [p for p in slots(wrapper) if "!" not in p]
    around: Counter = Counter()
    for p in clean:
        if p in sizes:
            around[p.rpartition("/")[0]] += sizes[p]
    return clean, sorted(around, key=lambda p: (around[p], p), reverse=True)


def article_text(found: list[tuple[str, str]], places: set[str], elements: list[str]) -> list[str]:
    """The blocks of a page that hold its article.

    Those inside an ``article``, else ``main``, element; without text in either, those inside the first
    of ``elements`` that the page has. The empty path stands for the whole page.
    """
    found = [(path, text) for path, text in found if path in places]
    for name in ARTICLE:
        if inside := [text for path, text in found if framed(path, name)]:
            return inside
    for element in elements:
        if element:
            inside = [text for path, text in found if path == element or path.startswith(f"{element}/")]
        else:
            inside = [text for _, text in found] if any("/" not in path for path, _ in found) else []
        if inside:
            return inside
    return []


def _merged(wrappers: DataFrame) -> DataFrame:
    def merge(table: pa.Table) -> pa.Table:
        wrapper: list = []
        sizes: Counter = Counter()
        for text in table["wrapper"].to_pylist():
            other, more = json.loads(text)
            wrapper = align(wrapper, other) if wrapper else other
            sizes.update(more)
        places, elements = article_slots(wrapper, sizes)
        return pa.table({"site": table["site"][:1], "slots": pa.array([places], pa.list_(pa.string())),
                         "elements": pa.array([elements], pa.list_(pa.string()))})

    return wrappers.groupBy("site").applyInArrow(merge, "site string, slots array<string>, elements array<string>")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``site, slots, elements`` (see ``article_slots``) from all pages of ``site`` and ``html``.

    Each task aligns its own pages of a host first, so a host of any size brings one wrapper per
    task to the last step.
    """
    def run(batches):
        wrappers: dict[str, list] = {}
        sizes: dict[str, Counter] = {}
        seen: set = set()
        for part in slices(batches, "html"):
            for site, page in zip(part.column("site").to_pylist(), part.column("html").to_pylist()):
                found = blocks(page)
                size = sizes.setdefault(site, Counter())
                if not any(framed(path, name) for path, _ in found for name in ARTICLE):
                    for path, text in found:
                        size[path] += len(text)
                form = (site, hash(tuple(path for path, _ in found)))
                if form not in seen:
                    seen.add(form)
                    own = shape(found)
                    wrappers[site] = align(wrappers[site], own) if site in wrappers else own
        sites = list(wrappers)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sites, pa.string()), pa.array([json.dumps([wrappers[s], sizes[s]]) for s in sites], pa.string())],
            ["site", "wrapper"])

    return _merged(pages.select("site", "html").mapInArrow(run, "site string, wrapper string"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of every row of ``pages``, blocks joined by an empty line.

    The host is taken from ``url``; pages without one share a wrapper. Null and empty pages, and
    pages without article text, give an empty text; repeated rows give repeated results.
    """
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    placed = pages.select("page_id", "url", "html", site.alias("site"))
    wrappers = saved(infer_wrappers(placed).withColumnRenamed("site", "of_site"), "wrappers")

    def run(batches):
        for part in slices(batches, "html"):
            texts = []
            for page, places, elements in zip(*(part.column(c).to_pylist() for c in ("html", "slots", "elements"))):
                texts.append("\n\n".join(article_text(blocks(page), set(places or ()), elements or [])))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (placed.join(wrappers, F.col("site") == F.col("of_site"), "left").select("page_id", "url", "html", "slots", "elements")
            .mapInArrow(run, f"page_id {kind}, url string, text string"))
