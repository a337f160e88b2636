"""Extract the main text of web pages by block rules in two passes.

A page is read as a run of text blocks.  Blocks inside navigation, forms,
asides, scripts and elements whose class, id or role names such a part are left
out; of the latter not articles, nor, on a page without an article, elements that
hold most of its text.  The first pass classifies the others by link density, length and
stop-word density; a block inside an ``article`` or ``main`` element counts as
text unless it is a mere link that is no heading or paragraph.  Languages differ in how many stop words they
use, so a page whose paragraphs hold few gets lower bounds, and in a language
without a list length and link density decide.  Short blocks without a clear sign stay
undecided.  The second pass gives them the label of their nearest decided
neighbours: text only if both sides, or the only side, are text.

Character references are decoded, white space in a block becomes one space,
and blocks are joined by an empty line.  Null, empty and text-free pages give
an empty text.  Unclosed elements close with the block or element around them,
unclosed tags before the next tag, so reading takes time in proportion to the page.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_columns import with_text_columns

MAX_LINK_DENSITY = 0.33
SHORT_CHARS, LONG_CHARS = 70, 200
LOW_STOP_WORDS, HIGH_STOP_WORDS = 0.2, 0.3

KNOWN_STOP_WORDS = 0.1  # a page with a smaller share is in none of the languages below

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Polish, Czech,
# Turkish, Russian, Ukrainian, Arabic and Persian.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their
they this to was we were which will with you
als am auch auf aus bei das dass dem den der des die ein eine einen einer es für hat ich im ist mit nach nicht sich
sie sind und von war wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour
que qui sa se ses son sont sur un une vous
al como con de del el ella en era es esta está fue ha la las lo los más no o para pero por que se ser si sin sobre su
sus también un una y ya
anche che ci come da dal dei del della delle di è gli ha hanno i il in la le lo ma nel nella non per più si sono su tra
ao aos as com da das do dos e ela ele em foi isso mais mas na nas não nos os ou pela pelo seu sua são também um uma
aan bij dat de deze die door een en het hij ik is maar met naar niet of om ook op te tot uit van voor was wordt ze zijn
att av den det efter en ett från för han har hon i inte jag kan med men och om på sig som till var vi är
ale była było był czy dla do go i ich jak jako jest już lub na nie od oraz po przez przy się są tak tego to tym w we z ze że
aby ale byl být co ho jako je jeho jsem jsou k když na nebo o od po pro při s se si tak v ve z za že
ama bir bu çok da daha de değil gibi her için ile ise kadar ne olan olarak sonra var ve veya ya
а без бы был была были было в вы для до его ее её если еще ещё же за и из или им их к как когда ко мы на не него но о об
он она они от по под при с со так то только ты у уже что чтобы это этот я
або але був була було в від він вона вони до є з за й і із її його на не по про та так у це цей що щоб як які який
أن أو إلى التي الذي الى ان بعد بين ثم على عن في قد كان كانت لا لم ما مع من هذا هذه هو هي و
از است این آن با برای به بود تا در را که می و یا
""".split())

# Elements whose text is no part of the page's text; captions and labels are, in an article.
ARTICLE_PARTS = frozenset("figcaption label".split())
HEADINGS_AND_PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote figcaption".split())
SKIPPED = frozenset("nav footer aside form menu dialog button select option textarea label fieldset legend "
                    "figcaption audio video canvas map".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre "
                   "section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A class, id or role that names page furniture: all its parts are words for furniture or its place.
_PLACE = (r"(?:site|page|main|primary|secondary|global|top|bottom|left|right|post|article|entry|list|items?|area|box|"
          r"bar|wrap|wrapper|container|section|block|inner|links?|form|buttons?|icons?|\d+)")
_PART = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
         r"comments?|commentlist|replies|reply|discussion|disqus|respond|side-?bar|widgets?|menu|nav|navbar|navigation|"
         r"breadcrumbs?|pagination|pager|toolbar|masthead|site-header|page-header|topbar|footer|share|sharing|social|"
         r"related|recommended|newsletter|subscribe|signup|login|search|complementary|contentinfo)")
# These tell furniture at either end of a longer name, but for names of a page's state or subject.
_SIGN = (r"(?:comments?|advert\w*|ads?|sponsor\w*|cookies?|newsletter|breadcrumbs?|pagination)")
FURNITURE = re.compile(rf"(?:{_PLACE}[_-]+)*{_PART}(?:[_-]+(?:{_PLACE}|{_PART}))*|{_SIGN}[_-][\w-]+|"
                       rf"(?!(?:has|no|with|without|tag|category|type|format)[_-])[a-z0-9]+[_-]{_SIGN}", re.I)

# Quotes hold a value only after an equals sign; a new tag ends one that was never closed.
_ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+"
_HIDDEN = re.compile(rf"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|head|object)\b{_ATTRIBUTES}>"
                     r".*?(?:</\1\s*>|$)", re.I | re.S)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/<>]*)({_ATTRIBUTES})(?:>|(?=<)|$)|<[!?][^<>]*>?")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_furniture(tag: str, attributes: str, inside: int) -> bool:
    if tag in SKIPPED and not (inside and tag in ARTICLE_PARTS) or tag == "header" and not inside:
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    return any(FURNITURE.fullmatch(name) for m in _NAMES.finditer(attributes)
               for name in next(filter(None, m.groups()), "").split())


def page_blocks(page: str) -> list[tuple[str, int, bool]]:
    """(text, characters in links, inside an article) of each block outside page furniture."""
    page = _HIDDEN.sub(" ", page)
    opened: set[int] = set()
    while True:
        blocks, left_out = _read_blocks(page, opened)
        largest = max(left_out, key=left_out.get, default=None)
        others = sum(left_out.values()) + sum(len(text) for text, _, _ in blocks)
        if largest is None or 2 * left_out[largest] <= others or any(inside for _, _, inside in blocks):
            return blocks
        opened.add(largest)


def _closed_elements(tags: list[re.Match]) -> set[int]:
    """The places of start tags that have an end tag of their own."""
    open_tags: dict[str, list[int]] = {}
    closed = set()
    for tag in tags:
        name = (tag[2] or "").lower()
        if not tag[1]:
            open_tags.setdefault(name, []).append(tag.start())
        elif open_tags.get(name):
            closed.add(open_tags[name].pop())
    return closed


def _read_blocks(page: str, opened: set[int]) -> tuple[list[tuple[str, int, bool]], dict[int, int]]:
    """The blocks, and the characters in each element left out for its names, by its place.

    Elements at the places in ``opened`` are read in spite of their names.
    """
    left_out: dict[int, int] = {}
    blocks: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    links = inside = 0
    skipped, depth = "", 0  # the element being left out, and how many of its name are open
    place = -1  # where it starts, if its names are the reason
    whole = False  # whether it has an end tag
    block = ""  # the element that the current block stands in

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            # a heading or paragraph of an article may be a link as a whole
            links_count = 0 if inside and block in HEADINGS_AND_PARAGRAPHS else len(
                " ".join(html.unescape("".join(linked)).split()))
            blocks.append((text, links_count, inside > 0))
        parts, linked = [], []

    def add(text: str) -> None:
        if not skipped:
            parts.append(text)
            if links:
                linked.append(text)
        elif place >= 0:
            left_out[place] = left_out.get(place, 0) + len(" ".join(text.split()))

    at = 0
    tags = list(_TAG.finditer(page))
    closed = _closed_elements(tags)
    for tag in tags:
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        ends = bool(tag[1])
        if skipped:
            if name == skipped and not tag[3].endswith("/"):
                depth += -1 if ends else 1
            reopens = name in ("article", "main") and not ends and not inside and skipped != name and not whole
            if depth and not reopens:
                continue
            skipped, depth = "", 0  # closed, or an unclosed element before the article
            if ends:
                continue
        if name in BLOCKS:
            close()
            links, block = 0, "" if ends else name
        elif name == "br":
            add(" ")
        elif name == "a":
            links = 0 if ends else 1
        if name in VOID:
            continue
        if not ends and _is_furniture(name, "" if tag.start() in opened else tag[3], inside):
            skipped, depth, whole = name, 1, tag.start() in closed
            place = -1 if _is_furniture(name, "", inside) else tag.start()
        elif name in ("article", "main"):
            inside = max(0, inside + (-1 if ends else 1))
    add(page[at:])
    close()
    return blocks, left_out


def _stop_words(text: str) -> tuple[int, int]:
    """How many words are stop words, and how many there are."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def _usual_density(blocks: list[tuple[str, int, bool]]) -> float:
    """The share of stop words in the page's paragraphs."""
    counts = [_stop_words(text) for text, linked, _ in blocks
              if len(text) >= SHORT_CHARS and linked <= MAX_LINK_DENSITY * len(text)]
    return sum(c[0] for c in counts) / max(1, sum(c[1] for c in counts))


def _first_label(text: str, linked: int, inside: bool, usual: float) -> bool | None:
    """True for text, False for furniture, None if the block alone doesn't tell.

    ``usual`` is the share of stop words in the page's paragraphs.
    """
    if linked > MAX_LINK_DENSITY * len(text) and not (inside and linked < len(text)):
        return False
    if inside:
        return True
    if "\N{COPYRIGHT SIGN}" in text:
        return False
    if len(text) < SHORT_CHARS:
        return False if linked else None
    if usual < KNOWN_STOP_WORDS:
        return True
    found, words = _stop_words(text)
    density = found / words / min(1, usual / HIGH_STOP_WORDS)
    if density >= HIGH_STOP_WORDS or density >= LOW_STOP_WORDS and len(text) >= LONG_CHARS:
        return True
    return None if density >= LOW_STOP_WORDS else False


def main_text(page: str | None) -> str:
    """The text blocks of a page, joined by empty lines."""
    blocks = page_blocks(page or "")
    usual = _usual_density(blocks) if not all(inside for _, _, inside in blocks) else 1.0
    labels = [_first_label(*block, usual) for block in blocks]

    def nearest(order: range) -> list[bool | None]:
        found, last = [None] * len(labels), None
        for i in order:
            last = labels[i] if labels[i] is not None else last
            found[i] = last
        return found

    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    # with a decided side on either hand both must be text; a page of short blocks only is text
    keep = [label if label is not None else before[i] is not False and after[i] is not False
            for i, label in enumerate(labels)]
    return "\n\n".join(block[0] for block, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame, page: str = "html", target: str = "text") -> DataFrame:
    """``pages`` with the main text instead of the markup."""
    return with_text_columns(pages, [page], f"`{target}` string",
                             lambda column: [pa.array([main_text(x) for x in column.to_pylist()], pa.string())],
                             drop=[page])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
