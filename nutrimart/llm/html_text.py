"""Main text of web pages, by boosted trees over the nodes of the page's element tree.

Each element is described by how dense its text is, what its class and id say, how deep it lies and
how it compares with its siblings. Boosted trees, fitted on made-up pages whose parts are known, give
each element the odds of belonging to the article. Decoding goes through the tree: an element stays
only if its own evidence and that of its parts speak for it, and nothing inside a dropped element stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrimart.llm.trees import Trees, fit

#: Made-up pages that the trees are fitted on.
TRAINING_PAGES = 300
#: A comment, a declaration or a tag. A quote opens a value only after an equals sign; what has no end reaches to the end of the page.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^>])*+)(>|\Z)", re.S)
#: The same without regard to quotes, for pages whose quotes would swallow the rest.
_UNQUOTED_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)(>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
_SKIPPED = frozenset("script style title noscript template textarea select iframe svg".split())
_BLOCKS = frozenset(
    "address article aside blockquote body dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header html li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
#: What an opening tag ends if it is still open: paragraphs end at any block, the others at their like.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_TAGS = "nav header footer aside article main section div p h1 h2 h3 ul ol li a form table figure button".split()
_MENU = "nav menu navbar navigation breadcrumb topbar links".split()
_NOTICE = "cookie consent banner notice gdpr popup modal newsletter subscribe alert".split()
_ADVERT = "ad ads advert advertisement sponsored promo sponsor".split()
_ASIDE = "sidebar widget related recommended share social tags trending author".split()
_READERS = "comments comment discussion replies disqus respond".split()
_ENDING = "footer copyright bottom legal".split()
_ARTICLE = "content article post entry story body text main".split()


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    tokens: tuple[str, ...]
    #: Text and child elements in page order.
    parts: list[str | int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    size: int = 1


def parse(page: str) -> list[Element]:
    """Elements of a page in order of their opening tags; element 0 stands for the page itself.

    Text is decoded. Unclosed and stray tags are tolerated as browsers do, scripts and the like are
    left out, and a ``<`` that opens no tag is text. The time grows with the length of the page, also if
    its tags and quotes don't end.
    """
    nodes, stack, at, pattern, opened = [Element("", -1, 0, ())], [0], 0, _TAG, Counter()

    def add_text(text: str) -> None:
        if text:
            nodes[stack[-1]].parts.append(html.unescape(text))

    def close(place: int) -> None:
        opened.subtract(nodes[number].tag for number in stack[place:])
        del stack[place:]

    while tag := pattern.search(page, at):
        if tag[2] and not tag[4]:
            if pattern is _UNQUOTED_TAG:
                break
            pattern = _UNQUOTED_TAG
            continue
        add_text(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in _SKIPPED and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag[1]:
            for place in range(len(stack) - 1, 0, -1) if opened[name] > 0 else ():
                if nodes[stack[place]].tag == name:
                    close(place)
                    break
        elif name == "br":
            nodes[stack[-1]].parts.append(" ")
        elif name not in _EMPTY:
            ends = _ENDS.get(name, ()) + (("p",) if name in _BLOCKS else ())
            for place in range(len(stack) - 1, 0, -1) if any(opened[tag] > 0 for tag in ends) else ():
                if nodes[stack[place]].tag in ends:
                    close(place)
                    break
                if nodes[stack[place]].tag in ("ul", "ol", "dl", "table", "div", "article", "section"):
                    break
            words = tuple(t for a in _ATTRIBUTE.findall(tag[3]) for t in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", a).lower()) if t) if tag[3] else ()
            nodes[stack[-1]].parts.append(len(nodes))
            nodes.append(Element(name, stack[-1], len(stack), words))
            stack.append(len(nodes) - 1)
            opened[name] += 1
    add_text(page[at:])
    for number in range(len(nodes) - 1, -1, -1):
        node = nodes[number]
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
                node.marks += part.count(".") + part.count(",")
        if node.tag == "a":
            node.link_chars = node.chars
        if node.parent >= 0:
            above = nodes[node.parent]
            above.chars += node.chars
            above.link_chars += node.link_chars
            above.marks += node.marks
            above.size += node.size
    return nodes


#: Places of the flags among an element's features: its tag, then what its class and id speak of, then
#: the same two for everything around it.
_KINDS = (_MENU, _NOTICE, _ADVERT, _ASIDE, _READERS, _ENDING, _ARTICLE)
_NUMBERS = 12
_FLAG_OF = {("tag", tag): i for i, tag in enumerate(_TAGS)} | {("token", token): len(_TAGS) + i for i, kind in enumerate(_KINDS) for token in kind}
_FLAGS = len(_TAGS) + len(_KINDS)


def describe(nodes: list[Element]) -> np.ndarray:
    """One row of features for each element."""
    page, before, numbers = max(1, nodes[0].chars), 0, []
    own, around = np.zeros((len(nodes), _FLAGS), np.float32), np.zeros((len(nodes), _FLAGS), np.float32)
    flags = ([], [])
    for number, node in enumerate(nodes):
        above = nodes[node.parent] if node.parent >= 0 else node
        siblings, chars = max(1, len(above.parts)), node.chars
        numbers.append((
            node.depth, chars, node.link_chars / (chars or 1), chars / node.size, node.marks / (chars or 1), number / len(nodes),
            siblings, chars / (above.chars or 1), above.chars / siblings, chars / page, before / page, node.size,
        ))
        before += sum(len(part) for part in node.parts if isinstance(part, str))
        for place in (_FLAG_OF.get(("tag", node.tag)), *(_FLAG_OF.get(("token", token)) for token in node.tokens)):
            if place is not None:
                flags[0].append(number)
                flags[1].append(place)
    own[flags] = 1
    parents = np.array([node.parent for node in nodes])
    depths = np.array([node.depth for node in nodes])
    order = np.argsort(depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[1:]:
        around[level] = np.maximum(own[parents[level]], around[parents[level]])
    return np.hstack([np.array(numbers, np.float32), own, around])


def decode(nodes: list[Element], log_odds: list[float]) -> list[bool]:
    """The elements that stay: each has evidence of its own or holds a part that outweighs it, and so has all around it."""
    score, best = list(log_odds), [0.0] * len(nodes)
    for number in range(len(nodes) - 1, 0, -1):
        score[number] += best[number]
        above = nodes[number].parent
        best[above] = max(best[above], score[number])
    keep = [True] * len(nodes)
    for number in range(1, len(nodes)):
        keep[number] = keep[nodes[number].parent] and score[number] > 0
    return keep


def text_of(nodes: list[Element], keep: list[bool]) -> str:
    """Text of the kept elements: one line a block, one space for any white space within."""
    blocks, line, stack = [], [], [iter(nodes[0].parts)]
    open_blocks = [True]

    def end_line() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if open_blocks.pop():
                end_line()
        elif isinstance(part, str):
            line.append(part)
        else:
            block = nodes[part].tag in _BLOCKS
            if block:
                end_line()
            if keep[part]:
                stack.append(iter(nodes[part].parts))
                open_blocks.append(block)
    return "\n".join(blocks)


def made_up_page(random: Random) -> str:
    """A page of invented words whose elements carry ``data-main`` (0 or 1) where the article starts or is interrupted."""

    def words(low: int, high: int) -> str:
        return " ".join("x" * random.randint(2, 9) + random.choice(["", "", "", "", ",", "."]) for _ in range(random.randint(low, high)))

    def named(tokens: list[str]) -> str:
        return random.choice(['class="{}"', 'id="{}"', 'class="site-{}"', 'class="{} block"']).format(random.choice(tokens))

    def part(tags: list[str], tokens: list[str], inside: str) -> str:
        tag = random.choice(tags)
        name = "" if tag not in ("div", "section", "p", "ul") and random.random() < 0.6 else named(tokens)
        return f'<{tag} data-main="0" {name}>{inside}</{tag}>'

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f"<li><a href=x>{words(1, 4)}</a></li>" for _ in range(random.randint(low, high))) + "</ul>"

    def paragraphs(low: int, high: int) -> str:
        return "".join(f"<p>{words(1, 90)}</p>" for _ in range(random.randint(low, high)))

    def some(*parts: str) -> str:
        return "".join(p for p in parts if random.random() < 0.5)

    advert = lambda: part(["div", "div", "aside", "p"], _ADVERT, random.choice([words(2, 25), f"<p>{words(2, 25)}</p>", f"<a href=x>{words(2, 9)}</a>"]))
    parts, longest = random.choice([(2, 6), (25, 120), (25, 120), (25, 120)])
    inner = [f"<p>{random.choice(['', '<b>'])}{words(1, longest)}</p>" for _ in range(random.randint(1, parts))]
    extras = [f"<h2>{words(1, 6)}</h2>", f"<ul>{''.join(f'<li>{words(2, 20)}</li>' for _ in range(4))}</ul>", f"<blockquote><p>{words(5, 40)}</p></blockquote>", f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>"]
    for extra in [*extras, advert(), part(["div"], _ASIDE, links(2, 5))]:
        if random.random() < 0.25:
            inner.insert(random.randint(0, len(inner)), extra)
    tag = random.choice(["article", "article", "main", "div", "div", "section"])
    name = named(_ARTICLE) if tag in ("div", "section") or random.random() < 0.3 else ""
    article = f'<{tag} data-main="1" {name}><h1>{words(1, 12)}</h1>{"".join(inner)}</{tag}>'
    form = f"<form data-main=0><p>{words(2, 12)}</p><button>{words(1, 2)}</button></form>"
    readers = part(["div", "section"], _READERS, "".join(f"<div><p>{words(2, 50)}</p></div>" for _ in range(random.randint(1, 8))))
    above = some(part(["nav", "nav", "div", "ul"], _MENU, links(2, 12)), part(["header"], _MENU, f"<a href=x>{words(1, 4)}</a><p>{words(1, 9)}</p>"), part(["div", "section"], _NOTICE, paragraphs(1, 2)), advert(), form)
    side = some(part(["aside", "div"], _ASIDE, f"<h3>{words(1, 3)}</h3>" + links(2, 9)), part(["aside", "div"], _ASIDE, paragraphs(1, 3)))
    below = some(readers, readers, advert(), form, part(["div", "section"], _NOTICE, paragraphs(1, 2)), part(["footer", "footer", "div"], _ENDING, random.choice([words(3, 30), f"<p>{words(3, 30)}</p>", links(2, 8)])))
    middle = random.choice([side + article, article + side])
    return f"<html><body>{above}{random.choice(['<div class=wrapper>{}</div>', '{}']).format(middle)}{below}</body></html>"


def train(pages: int = TRAINING_PAGES, seed: int = 1) -> Trees:
    """Fit the trees on ``pages`` made-up pages. An element is positive if it holds the article or is part of it."""
    random, rows, labels = Random(seed), [], []
    for _ in range(pages):
        page = made_up_page(random)
        flags = [(tag[3].count("data-main") and ("1" if 'data-main="1"' in tag[3] else "0")) or "" for tag in _TAG.finditer(page) if tag[2] and not tag[1]]
        nodes = parse(page)
        label = [True] * len(nodes)
        holds = [False] * len(nodes)
        for number in range(len(nodes) - 1, 0, -1):
            holds[number] |= flags[number - 1] == "1"
            holds[nodes[number].parent] |= holds[number]
        within = [False] * len(nodes)
        for number in range(1, len(nodes)):
            flag = flags[number - 1]
            within[number] = flag == "1" or (within[nodes[number].parent] and flag != "0")
            label[number] = within[number] or holds[number]
        rows.append(describe(nodes))
        labels += label
    return fit(np.concatenate(rows), np.array(labels, float))


def extract(pages: DataFrame, model: Trees) -> DataFrame:
    """``pages`` with the column html replaced by text, the article's text; all rows and other columns stay.

    A null or empty page, and one without an article, has an empty text. A column already called
    text is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    others = [c for c in pages.columns if c not in ("html", "text")]
    source = pages.select(*[F.col(f"`{c}`") for c in others], F.col("html").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for start in range(0, len(batch), 200):
                trees = [parse(page or "") for page in batch.column(len(others)).slice(start, 200).to_pylist()]
                odds, at = shared.value.log_odds(np.concatenate([describe(nodes) for nodes in trees])).tolist(), 0
                for nodes in trees:
                    texts.append(text_of(nodes, decode(nodes, odds[at : at + len(nodes)])))
                    at += len(nodes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=batch.schema.names)

    return source.mapInArrow(run, source.schema)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    return extract(pages.select("page_id", "url", "html"), train()).withColumn("n_chars", F.length("text").cast("long"))
