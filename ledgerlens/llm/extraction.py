"""Main text of web pages by wrappers inferred per host.

Pages of one host come from few templates.  Their token streams are aligned one
after another into a wrapper, a regular expression without unions: tags that
all pages share, groups that repeat, groups that are optional, and text slots.
Partial wrappers are inferred where the pages lie and then merged per host, so a
host of any size is covered by all its pages without gathering them.  The
wrapper says which element holds the main text: starting from the whole page, it
follows the element that has most of the text that varies from page to page.
Inside it, boxes that say the same on most pages are left out as parts of the
template.  Names of tags and classes only settle what the wrapper leaves open:
which of several nested elements to take, and which varying parts are menus,
adverts or comments.  A page that lacks its host's main element gets a wrapper of
its own.

Blocks of text are trimmed, with each run of white space turned into a space,
and joined by line feeds in page order; character references are decoded.
Null and empty pages give an empty text, broken markup is read like a browser
would.  Pages with a null or unusable address share one wrapper.  Repeated rows
are extracted each, and an empty table gives no rows.  Other columns are never
read, whatever their names.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, staged

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without content, those whose content is not markup, and blocks.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
BLOCK = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that an opening tag ends when it stands directly in their block.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("ul ol dl table menu select".split())
#: Elements that can be a page's main element.
HOLDERS = frozenset("html body main article section div form center table tbody tr td".split())
#: Elements that are left out where they say the same on most pages.
BOXES = frozenset("div section aside header ul ol dl table".split())
#: Elements that never hold main text, and words in names that say the same.
ASIDE = frozenset("nav footer aside form button select dialog menu head svg canvas object audio video label input".split()) | RAW
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|
sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|toolbar|topbar|footer|foot|comments?|comment-?list|respond|replies|disqus|
related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|pagination|pager|widget|copyright|complementary|contentinfo)(?:$|[\s_-])""", re.I | re.X)
#: Names of page headers, which head an article when they stand inside it.
TOP_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:main|article|articlebody|post|entry|content|story|text|body)(?:$|[\s_-])", re.I)
ANSWER_NAMES = re.compile(r"comment|respond|replies|disqus", re.I)
#: Elements nested deeper than this belong to their ancestor at that depth.
DEPTH = 40


def host_of(url: str | None) -> str:
    """The lower-case host of an address, empty when there is none."""
    try:
        return urlsplit((url or "").strip()).hostname or ""
    except ValueError:
        return ""


def name_of(tag: str, attributes: str) -> str:
    """An element's name: its tag with class, id and role, digits left out."""
    if "=" not in attributes:
        return tag
    said = " ".join(f"{a or b or c}" for _, a, b, c in ATTRIBUTE.findall(attributes))
    return f"{tag} {' '.join(re.sub(r'[0-9/]+', '', said).split())}".strip()


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """The page as ``(kind, value)``: open, close, void (elements) and text."""
    at, end = 0, len(page)
    while at < end:
        tag = TAG.search(page, at)
        if not tag:
            yield "text", page[at:]
            return
        if tag.start() > at:
            yield "text", page[at:tag.start()]
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if tag[1] or tag[4]:
            yield "close", name
        elif name in VOID:
            yield "void", name
        elif name in RAW:
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else end
        else:
            yield "open", name_of(name, tag[3] or tag[6] or "")


def walk(page: str) -> Iterator[tuple[str, object]]:
    """Well-nested form of ``tokens``: every opened element is closed once, and
    texts come decoded.  Yields ``enter`` name, ``leave`` tag, ``break`` and ``text``."""
    stack: list[str] = []
    for kind, value in tokens(page):
        if kind == "text":
            yield "text", html.unescape(value)
        elif kind == "void":
            yield "break", value
        elif kind == "open":
            tag = value.split(" ", 1)[0]
            down = None
            for depth in range(len(stack) - 1, max(-1, len(stack) - 12), -1):
                if stack[depth] in ENDS.get(tag, ()) or stack[depth] == "p" and tag in BLOCK:
                    down = depth
                if stack[depth] in SCOPE or stack[depth] in BLOCK and stack[depth] != "p":
                    break
            while down is not None and len(stack) > down:
                yield "leave", stack.pop()
            stack.append(tag)
            yield "enter", value
        elif value in stack:
            while True:
                tag = stack.pop()
                yield "leave", tag
                if tag == value:
                    break
    while stack:
        yield "leave", stack.pop()


def node(name: str) -> dict:
    """A wrapper element: ``n`` pages, ``chars`` of its own text, ``said`` that
    text's checksum while all pages agree, whether it repeats or is optional."""
    return {"name": name, "n": 1, "chars": 0, "said": 0, "repeats": 0, "optional": False, "parts": []}


def outline(page: str) -> dict:
    """The wrapper of a single page, with repeated groups folded."""
    root = node("")
    stack, depth = [root], 0
    for kind, value in walk(page):
        if kind == "enter":
            depth += 1
            if depth <= DEPTH:
                child = node(value)
                stack[-1]["parts"].append(child)
                stack.append(child)
        elif kind == "leave":
            if depth <= DEPTH:
                done = stack.pop()
                done["parts"] = folded(done["parts"])
            depth -= 1
        elif kind == "text" and (text := " ".join(value.split())):
            stack[-1]["chars"] += len(text)
            stack[-1]["said"] = zlib.crc32(text.encode("utf-8", "replace"), stack[-1]["said"])
    root["parts"] = folded(root["parts"])
    return root


def folded(parts: list[dict]) -> list[dict]:
    """Turn neighbouring repeats of a group of one to three elements into one
    repeated group."""
    for size in (1, 2, 3):
        out: list[dict] = []
        at = 0
        while at < len(parts):
            group = parts[at:at + size]
            if len(group) == size and len(out) >= size and [g["name"] for g in group] == [g["name"] for g in out[-size:]]:
                for k, g in enumerate(group):
                    merged = aligned(out[k - size], g, same_page=True)
                    merged["repeats"] = max(size, merged["repeats"])
                    out[k - size] = merged
                at += size
            else:
                out.append(parts[at])
                at += 1
        parts = out
    return parts


def aligned(a: dict, b: dict, same_page: bool = False) -> dict:
    """The wrapper of everything that wrappers ``a`` and ``b`` of one element match.

    Parts with equal names are matched in order; what one side lacks becomes
    optional, and text that differs becomes a slot.  Repeats on the ``same_page``
    say their texts one after the other, which other pages may say as well.
    """
    parts, at = [], 0
    places: dict[str, list[int]] = {}
    for i in range(len(b["parts"]) - 1, -1, -1):
        places.setdefault(b["parts"][i]["name"], []).append(i)
    for part in a["parts"]:
        found = places.get(part["name"], [])
        while found and found[-1] < at:
            found.pop()
        if found:
            parts += [x | {"optional": True} for x in b["parts"][at:found[-1]]]
            at = found.pop() + 1
            parts.append(aligned(part, b["parts"][at - 1], same_page))
        else:
            parts.append(part | {"optional": True})
    parts += [x | {"optional": True} for x in b["parts"][at:]]
    if same_page:
        said = None if None in (a["said"], b["said"]) else zlib.crc32(b"%d" % b["said"], a["said"])
    else:
        said = a["said"] if a["said"] == b["said"] else None
    return {"name": a["name"], "n": max(a["n"], b["n"]) if same_page else a["n"] + b["n"], "chars": a["chars"] + b["chars"], "said": said,
            "repeats": max(a["repeats"], b["repeats"]), "optional": a["optional"] or b["optional"],
            "parts": folded(parts) if len(parts) > max(len(a["parts"]), len(b["parts"])) else parts}


def expression(wrapper: dict) -> str:
    """The wrapper as a readable regular expression."""
    inner = ("#TEXT " if wrapper["said"] is None else "") + " ".join(expression(p) for p in wrapper["parts"])
    whole = f"<{wrapper['name']}> {inner.strip()} </>".replace("  ", " ") if wrapper["name"] else inner
    return f"({whole})+" if wrapper["repeats"] else f"({whole})?" if wrapper["optional"] else whole


def is_aside(name: str, within_main: bool) -> bool:
    """Whether an element's name says that it holds no main text."""
    tag, _, said = name.partition(" ")
    if tag in ASIDE or tag not in ("html", "body") and ASIDE_NAMES.search(said):
        return True
    return not within_main and (tag == "header" or bool(TOP_NAMES.search(said))) and not MAIN_NAMES.search(said)


def is_doubtful(name: str) -> bool:
    """Whether the name of an aside also says that it holds main text, as that of
    ``main`` with a class for its sidebar, or of a form around the whole page."""
    tag, _, said = name.partition(" ")
    return (tag in ("form", "main", "article") or tag not in ASIDE and bool(MAIN_NAMES.search(said))) and not ANSWER_NAMES.search(said)


def weigh(part: dict, fixed: bool) -> int:
    """Set ``text`` of ``part`` and all inside it: how much text varies there (or
    stands there, if ``fixed`` text counts too), asides left out.  Asides of
    doubtful name count where they have more than everything beside them;
    ``trusts`` says so."""
    clean = part["chars"] if fixed or part["said"] is None or part["n"] == 1 else 0
    doubtful = 0
    for p in part["parts"]:
        text = weigh(p, fixed)
        if not is_aside(p["name"], False):
            clean += text
        elif is_doubtful(p["name"]):
            doubtful += text
    part["trusts"] = doubtful > clean
    part["text"] = clean + doubtful if part["trusts"] else clean
    return part["text"]


def tag_of(part: dict) -> str:
    return part["name"].partition(" ")[0]


def chains(chain: list[dict]) -> Iterator[list[dict]]:
    """Nested elements from the page down to the one that holds the main text, for
    each template of the host.  Every next element has over half of the text of an
    average page with the one before; one that repeats is a part of the text."""
    last = chain[-1]
    inner = [p for p in last["parts"] if tag_of(p) in HOLDERS and not p["repeats"] and p["text"]
             and (not is_aside(p["name"], False) or last["trusts"] and is_doubtful(p["name"]))]
    most = [p for p in inner if 2 * p["text"] * last["n"] > last["text"] * p["n"]]
    if not most and tag_of(last) in ("", "html", "body"):
        # Text without an element of its own stands beside it: go by the tag.
        most = sorted((p for p in inner if tag_of(p) in ("article", "main")), key=lambda p: -p["text"])[:1]
    if not most:
        yield chain
    for p in most:
        yield from chains([*chain, p])


def has_title(part: dict) -> bool:
    """Whether a heading of the first level that varies stands in ``part``."""
    inside = tag_of(part) not in ("", "html", "body")
    return any(p["text"] and (tag_of(p) == "h1" or not is_aside(p["name"], inside) and has_title(p)) for p in part["parts"])


def is_template(part: dict) -> bool:
    """Whether all pages with ``part`` say the same in it."""
    return part["said"] is not None and all(is_template(p) for p in part["parts"])


def left_out(main: dict, path: str, core: str) -> Iterator[str]:
    """Paths inside the main element that the wrapper shows to be no main text:
    boxes that say the same on most pages, and lesser articles, which are teasers
    or comments.  Nothing on the way to ``core`` is left out."""
    def search(part: dict, path: str) -> Iterator[str]:
        for p in part["parts"]:
            at, tag = f"{path}/{p['name']}", tag_of(p)
            if not leads_to(at, core):
                same = tag in BOXES and p["n"] > 2 and 2 * p["n"] > main["n"] and is_template(p)
                lesser = tag == "article" and 2 * p["text"] < main["text"] and (tag_of(main) == "article" or not p["repeats"])
                if same and not is_template(main) or lesser:
                    yield at
                    continue
            yield from search(p, at)

    return search(main, path)


def leads_to(path: str, core: str) -> bool:
    """Whether the element at ``path`` is the one at ``core`` or around it."""
    return core == path or core.startswith(path + "/")


def main_parts(wrapper: dict) -> list[dict]:
    """Where a host's pages have their main text, the commonest template first.

    ``main`` is the path of the element to take, names joined by ``/``; ``core``
    that of the innermost element with most of the text; ``drop`` lists paths to
    leave out.
    """
    if not weigh(wrapper, False):
        weigh(wrapper, True)
    found = []
    for chain in chains([wrapper]):
        paths = ["/".join(["", *(p["name"] for p in chain[1:k + 1])]) if k else "" for k in range(len(chain))]
        named = [k for k, p in enumerate(chain) if tag_of(p) == "article"] or [k for k, p in enumerate(chain) if tag_of(p) == "main" or p["name"].endswith(" main")]
        at = named[-1] if named else len(chain) - 1
        if not has_title(chain[at]):
            at = next((k for k in range(at - 1, -1, -1) if has_title(chain[k])), at)
        found.append((-chain[-1]["text"], paths[at], {"main": paths[at], "core": paths[-1], "drop": list(left_out(chain[at], paths[at], paths[-1]))}))
    return [part for _, _, part in sorted(found, key=lambda x: x[:2])]


def placed(page: str) -> list[tuple[str, str, str]]:
    """The steps of ``walk`` with the path of the element entered or left."""
    steps, paths = [], [""]
    for kind, value in walk(page):
        if kind == "enter":
            paths.append(f"{paths[-1]}/{value}" if len(paths) <= DEPTH else paths[-1])
        steps.append((kind, value, paths[-1]))
        if kind == "leave":
            paths.pop()
    return steps


def text_in(steps: list[tuple[str, str, str]], part: dict) -> str:
    """The text of a page's main element, as ``main_parts`` describes it."""
    main, core, drop = part["main"], part["core"], set(part["drop"])
    within = main.rsplit("/", 1)[-1].partition(" ")[0] not in ("", "html", "body")
    blocks: list[str] = []
    now: list[str] = []
    inside, hidden = int(not main), 0

    def end_block() -> None:
        text = " ".join("".join(now).split())
        now.clear()
        if text:
            blocks.append(text)

    for kind, value, path in steps:
        if kind == "enter":
            if inside:
                if not hidden and value.partition(" ")[0] in BLOCK:
                    end_block()
                inside += 1
                hidden += hidden > 0 or path in drop or not leads_to(path, core) and is_aside(value, within)
            elif path == main:
                inside = 1
        elif kind == "leave":
            if inside and not hidden:
                if value in BLOCK:
                    end_block()
                elif value in ("td", "th"):
                    now.append(" ")
            if inside == 1:
                end_block()
            inside, hidden = max(0, inside - 1), max(0, hidden - 1)
        elif inside and not hidden:
            if kind == "text":
                now.append(value)
            elif value == "hr":
                end_block()
            else:
                now.append(" ")
    end_block()
    return "\n".join(blocks)


def main_text(page: str | None, parts: list[dict]) -> str:
    """The page's main text; ``parts`` are the ``main_parts`` of its host."""
    steps = placed(page or "")
    present = {path for _, _, path in steps} | {""}
    for part in parts:
        if part["main"] in present and (text := text_in(steps, part)):
            return text
    return next(filter(None, (text_in(steps, part) for part in main_parts(outline(page or "")))), "")


def wrappers(pages: DataFrame, spread: int = 32) -> DataFrame:
    """The wrapper of every host, as JSON: ``host, wrapper``.

    Every task aligns the pages it reads; the partial wrappers, one per host and
    task, are merged in two steps, so that none meets all of a host's tasks.
    """
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {}
        for batch in batches:
            for url, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                host, new = host_of(url), outline(page.as_py() or "")
                found[host] = aligned(found[host], new) if host in found else new
                if len(found) > 20_000:
                    yield rows(found)
                    found = {}
        yield rows(found)

    def rows(found: dict[str, dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())], names=["host", "wrapper"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for text in group["wrapper"].sort_values():
            whole = aligned(whole, json.loads(text)) if whole else json.loads(text)
        return group.head(1).assign(wrapper=json.dumps(whole))

    parts = pages.select("url", "html").mapInArrow(infer, "host string, wrapper string")
    parts = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(spread)).cast("int"))
    once = parts.groupBy("host", "part").applyInPandas(merge, "host string, wrapper string, part int")
    return once.groupBy("host").applyInPandas(merge, "host string, wrapper string, part int").select("host", "wrapper")


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page."""
    find = F.pandas_udf(lambda w: w.map(lambda x: json.dumps(main_parts(json.loads(x)))), "string")
    host = F.pandas_udf(lambda u: u.map(host_of), "string")
    # A host's main parts take a few hundred bytes.  Spark broadcasts the table while
    # its written size allows, and otherwise splits hot hosts in the join.
    main = staged(wrappers(pages).select("host", find("wrapper").alias("main")), "main-elements")

    def read_main(htmls: pd.Series, mains: pd.Series) -> pd.Series:
        known = {m: json.loads(m) for m in mains.unique()}
        return pd.Series([main_text(page, known[m]) for page, m in zip(htmls, mains, strict=True)], dtype=object)

    text = F.pandas_udf(read_main, "string")
    return (pages.select("page_id", "url", "html", host("url").alias("host")).join(main, "host")
            .select("page_id", "url", text("html", "main").alias("text")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page of ``folder``."""
    return extracted(read(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
