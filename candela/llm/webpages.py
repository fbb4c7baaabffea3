"""Extract the main text of web pages with wrappers learned per host.

A page is a stream of text slots, each named by the elements around it. Text
outside article and main elements that stays the same across a host's otherwise
unlike pages is template, such as a slogan; its slot carries a hash of the text. Runs of equal slots fold into one. The streams
of a host are aligned: slots that some pages lack become optional, slots or
groups that follow each other several times become repeated. The result is a
regular expression without alternatives, the host's wrapper. The slots in it
whose text varies hold the article.

Streams are aligned in shares of limited size, and so are the wrappers of the
shares, until a host has one. No task holds all streams of a host.
"""

from __future__ import annotations

import difflib
import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.texts import stored
from candela.sources.tables import read_table

#: A comment or tag. Quotes hold a value only after `=`; what is still open at the end of the page reaches to it.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<more>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)"""
    r"""|<[!?][^>]*+(?:>|\Z)""",
    re.S,
)
LABEL = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is never shown as text.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object"}
#: Those that hide the rest of a page that doesn't close them.
RAW = {"script", "style"}
#: Elements beside the article, and words in class, id or role that say the same.
BESIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"} | SILENT
BESIDE_LABELS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer header menu nav navigation newsletter notice popup promo related reply replies share sidebar social "
    "sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a label inside the article: related-posts is beside it, related-work is not.
LABEL_PARTS = BESIDE_LABELS | set(
    "area article articles bar block body bottom box button buttons container content entry form inner item items link links list "
    "outer page post posts reader section site slot thread title top unit user wrap wrapper".split()
)
#: Class words that tell what a page has or allows, such as has-sidebar or comments-open, not what the element is.
STATE = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[-_]\S+|\S+[-_](?:open|opened|closed|enabled|disabled))(?!\S)", re.I)
MAIN = {"article", "main"}
#: Elements that may hold the whole page, article included, though they are otherwise beside it.
AROUND = {"form", "header"}
MAYBE, SURE = 1, 2
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Most streams or wrappers, on average, that a task aligns for a host.
SHARE = 500
#: Text on at least this part of a host's distinct pages, and on so many, is template.
CONSTANT, FEWEST = 0.75, 3
#: Elements nested deeper share the slot name of those around them.
DEEPEST = 100
#: A stream that is longer after folding counts as one repeated group of its slots.
LONGEST = 1000
TEMPLATE = re.compile(r"#[0-9a-f]{16}$")
#: An open element of the first kind ends where one of the second kind begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


def _says_beside(label: str, inside: bool) -> bool:
    """Whether a class, id or role names something beside the article; inside the article, all of it must say so."""
    words = set(re.findall("[a-z]+", label.lower()))
    if not inside:
        return not words.isdisjoint(BESIDE_LABELS)
    # A header inside the article holds its heading.
    return not words.isdisjoint(BESIDE_LABELS - {"header"}) and words <= LABEL_PARTS


def slots(page: str) -> list[tuple[str, str]]:
    """(slot, text) of each block of text in page order, white space made single.

    A slot is named by its block elements; `!` marks one beside the article.
    """
    out: list[tuple[str, str]] = []
    held: list[str] = []
    # Open elements: name, name of the slot inside it, whether it is beside the article (SURE if an article in it is too).
    stack: list[tuple[str, str, int]] = []
    opened: Counter[str] = Counter()
    unclosed: set[str] = set()

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((("!" if stack and stack[-1][2] else "") + (stack[-1][1] if stack else ""), text))

    at = 0
    while match := TAG.search(page, at):
        held.append(page[at : match.start()])
        at, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        block = name not in INLINE
        if block:
            flush()
        elif name == "br":
            held.append(" ")
        if match["end"]:
            if opened[name]:
                while (last := stack.pop()[0]) != name:
                    opened[last] -= 1
                opened[name] -= 1
            continue
        if name in SILENT:
            alone = name in unclosed or (name == "svg" and match["more"].endswith("/"))
            close = None if alone else re.compile(f"</{name}[\\s>]", re.I).search(page, at)
            if close:
                at = close.start()
            elif name in RAW:
                at = len(page)
            else:
                if not alone:
                    unclosed.add(name)
                continue
        if block and name not in VOID:
            while stack and (stack[-1][0] == "p" or name in ENDS.get(stack[-1][0], ())):
                opened[stack.pop()[0]] -= 1
            above, hidden = (stack[-1][1], stack[-1][2]) if stack else ("", 0)
            parts = above.split("/")
            inside = not MAIN.isdisjoint(parts)
            said = " ".join(STATE.sub(" ", m[1] or m[2] or m[3] or "") for m in LABEL.finditer(match["more"]))
            label = any(_says_beside(own, inside) for own in said.split())
            if name in BESIDE and not (inside and name == "header"):
                hidden = max(hidden, MAYBE if name in AROUND else SURE)
            elif name in MAIN:
                # Labels around an article don't hide it, unless its own say the same. Articles within one may be comments.
                if "article" in parts:
                    hidden = max(hidden, MAYBE if label else 0)
                elif hidden != SURE and not label:
                    hidden = 0
            elif label and name not in ("html", "body"):
                hidden = max(hidden, MAYBE)
            named = len(parts) <= DEEPEST or (name in MAIN and not inside)
            stack.append((name, f"{above}/{name}" if named else above, hidden))
            opened[name] += 1
    held.append(page[at:])
    flush()
    return out


def fold(stream: list[str], longest: int = 3) -> list[str]:
    """The stream with groups of up to `longest` slots that follow each other written once, marked `+`."""
    for size in range(1, longest + 1):
        out: list[str] = []
        for slot in stream:
            out.append(slot)
            plain = [s.rstrip("+") for s in out[-2 * size :]]
            if len(plain) == 2 * size and plain[:size] == plain[size:]:
                del out[-size:]
                out[-size:] = [s + "+" for s in plain[:size]]
        stream = out
    return stream


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper extended to match one more stream; slots that only one side has become optional (`?`)."""
    a, b = [s.rstrip("+?") for s in wrapper], [s.rstrip("+?") for s in stream]
    out: list[str] = []
    for kind, a0, a1, b0, b1 in difflib.SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y, name in zip(wrapper[a0:a1], stream[b0:b1], a[a0:a1]):
                marks = x[len(name) :] + y[len(name) :]
                out.append(name + "+" * ("+" in marks) + "?" * ("?" in marks))
        else:
            out += [s if s.endswith("?") else s + "?" for s in [*wrapper[a0:a1], *stream[b0:b1]]]
    return fold(_loosened(out))


def _loosened(wrapper: list[str]) -> list[str]:
    """Optional slots in a row that name a slot twice come in any order: they become one repeated group, each slot in it once."""
    out: list[str] = []
    for optional, run in itertools.groupby(wrapper, lambda s: s.endswith("?")):
        own = list(run)
        names = dict.fromkeys(s.rstrip("+?") for s in own)
        out += [f"{s}+?" for s in sorted(names)] if optional and len(names) < len(own) else own
    return out


def _shortened(stream: list[str]) -> list[str]:
    return stream if len(stream) <= LONGEST else [f"{s}+?" for s in sorted({s.rstrip("+") for s in stream})]


def _content(wrapper: list[str]) -> list[str]:
    """Slots that hold the article: those in article or main elements, or else all that aren't beside it. Template is neither."""
    shown = [name for s in wrapper if not (name := s.rstrip("+?")).startswith("!") and not TEMPLATE.search(name)]
    return [s for s in shown if MAIN & set(s.split("/"))] or shown


def _token(slot: str, text: str) -> str:
    """A slot with the hash of its text."""
    return f"{slot}#{xxhash.xxh3_64_hexdigest(text)}"


def _aligned(streams: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[str] = []
    for k, stream in enumerate(streams["stream"].sort_values()):
        wrapper = align(wrapper, stream.split(" ")) if k else stream.split(" ")
    return pd.DataFrame({"host": [streams["host"].iloc[0]], "share": [streams["share"].iloc[0]], "stream": [" ".join(wrapper)]})


def host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _constant(streams: DataFrame) -> DataFrame:
    """host and the texts outside its articles that most of its streams share."""
    token = F.explode(F.array_distinct(F.split("stream", " "))).alias("token")
    seen = streams.select("host", token).where(~F.col("token").rlike(f"/(?:{'|'.join(sorted(MAIN))})[/#]"))
    seen = seen.groupBy("host", "token").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= FEWEST)
    total = streams.groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    return seen.join(total, "host").where(F.col("pages") >= CONSTANT * F.col("total")).groupBy("host").agg(F.collect_list("token").alias("template"))


def _template(streams: DataFrame) -> DataFrame:
    """host and its template slots, from the distinct (host, stream) of all pages.

    Pages that share more texts than they have of their own may be versions of
    one article, so only the others tell what is template.
    """
    own = F.array_distinct(F.split("stream", " "))
    unlike = streams.join(_constant(streams), "host").where(2 * F.size(F.array_intersect(own, "template")) <= F.size(own))
    return _constant(unlike.select("host", "stream"))


def wrappers(pages: DataFrame) -> DataFrame:
    """host, wrapper (array of slots with marks), content (its article slots) and template, from all pages (url, html)."""

    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Pages that differ only beside the article count once.
            batch["stream"] = [" ".join(_token(s, text) for s, text in slots(page or "") if s[:1] != "!") for page in batch.pop("html")]
            yield batch[batch["stream"] != ""]

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [set(t) if t is not None else () for t in batch.pop("template")]
            plain = [[s if s in own else TEMPLATE.sub("", s) for s in stream.split(" ")] for stream, own in zip(batch["stream"], known)]
            batch["stream"] = [" ".join(_shortened(fold(stream))) for stream in plain]
            yield batch.drop_duplicates()

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["wrapper"] = [s.split(" ") for s in batch.pop("stream")]
            batch["content"] = [sorted(set(_content(w))) for w in batch["wrapper"]]
            batch["template"] = [sorted({name for s in w if TEMPLATE.search(name := s.rstrip("+?"))}) for w in batch["wrapper"]]
            yield batch

    found = pages.select(host("url").alias("host"), "html").mapInPandas(streams, "host string, stream string")
    found = stored(found.distinct())
    merged = stored(found.join(_template(found), "host", "left").mapInPandas(marked, "host string, stream string").distinct())
    shares = merged.count() // SHARE + 1
    merged = merged.withColumn("share", F.pmod(F.xxhash64("stream"), F.lit(shares)))
    while True:
        merged = merged.groupBy("host", "share").applyInPandas(_aligned, "host string, share long, stream string")
        if shares == 1:
            break
        shares = -(-shares // SHARE)
        merged = merged.withColumn("share", F.pmod("share", F.lit(shares)))
    return merged.select("host", "stream").mapInPandas(finished, "host string, wrapper array<string>, content array<string>, template array<string>")


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of pages (page_id, url, html): the article's blocks, one per line.

    A page without article text, an empty or a null one has an empty text.
    Pages without a url share one wrapper.
    """
    learned = stored(wrappers(pages)).select(F.col("host").alias("of"), "content", "template")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, content, template in zip(batch.pop("html"), batch.pop("content"), batch.pop("template")):
                own = slots(page or "")
                wanted = set(content if content is not None else ())
                # A page that leaves out the wrapper's article is read by its own slots.
                if not any(s in wanted for s, _ in own):
                    wanted = set(_content([s for s, _ in own]))
                same = set(template if template is not None else ())
                texts.append("\n".join(text for s, text in own if s in wanted and not (same and _token(s, text) in same)))
            batch["text"] = texts
            yield batch

    rows = pages.select("page_id", "url", "html").join(learned, host("url") == F.col("of"), "left").drop("of")
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return rows.mapInPandas(extract, f"{kinds}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
