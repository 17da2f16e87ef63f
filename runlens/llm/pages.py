"""The main text of web pages, without menus, adverts and other surroundings.

A page is cut into leaf blocks: runs of text that no block-level tag interrupts. A
linear-chain conditional random field labels the blocks in page order from the tags
around them and from their text. It is trained on labelled pages and decoded with the
Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from math import exp, log
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from runlens.llm.frames import annotate

# A quote opens a value only after the = of an attribute; elsewhere it is part of a name or value.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)
    (?P<attributes>(?:\s++|/(?!>)|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)?+)?+)*+)(?P<empty>/?)(?:>|\Z)""", re.S | re.X)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
HIDDEN = ("script", "style", "head", "noscript", "template", "svg", "iframe", "title", "textarea", "select", "object", "audio", "video", "canvas")
# Hidden elements that end with their parent when they have no end tag; the others then hide the rest of the page.
END_WITH_PARENT = frozenset("svg select audio video canvas".split())
LITERAL = frozenset("script style noscript iframe title textarea".split())  # tags inside are text
# An svg without an end tag also ends before these, unless they stand in a part of it that holds HTML.
NOT_IN_SVG = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
                       "ruby s small span strong strike sub sup table tt u ul var".split())
HTML_IN_SVG = frozenset("foreignobject desc title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RESULT = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])


@dataclass
class Block:
    """``around``: features of the open tags."""

    text: str
    around: tuple[str, ...]
    linked: int  # characters inside links


def _end_of_hidden(html: str, at: int, name: str, parent: str, around: Collection[str]) -> int:
    """Where the text goes on after the start tag of ``name``, which ends at ``at``. ``around``: the open elements, ``parent`` the nearest block."""
    if name not in END_WITH_PARENT:
        end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
        return end.end() if end else at if name == "head" else len(html)  # an unclosed head would hide the page
    inner: list[str] = []
    while m := TAG.search(html, at):
        at, tag = m.end(), (m["name"] or "").lower()
        drawing = name == "svg" and HTML_IN_SVG.isdisjoint(inner)
        if not tag:
            continue
        if m["end"]:
            if tag in inner:
                while inner.pop() != tag:
                    pass
            elif tag == name:
                return at
            elif tag in around:
                return m.start()
        elif drawing:
            if tag in NOT_IN_SVG:
                return m.start()
            if not m["empty"]:
                inner.append(tag)
        elif tag in LITERAL:
            at = _end_of_hidden(html, at, tag, parent, around)
        else:
            if tag not in INLINE and tag not in HIDDEN:
                closed = CLOSES_ITSELF.get(tag, ("p",))
                while inner and inner[-1] in closed:
                    inner.pop()
                if not inner and parent in closed:
                    return m.start()
            if tag not in VOID and not (tag == "svg" and m["empty"]):
                inner.append(tag)
    return len(html)


def leaf_blocks(html: str) -> list[Block]:
    """Blocks with text in page order: references decoded, white space turned into single spaces."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0
    link = False
    inline: Counter[str] = Counter()  # open elements that are not on the stack

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, stack[-1][1] if stack else (), linked))
            parts.clear()
        linked = 0

    while at < len(html):
        m = TAG.search(html, at)
        if m is None or m.start() > at:
            piece = html[at:m.start() if m else len(html)]
            parts.append(piece)
            linked += len(piece) * link
        if m is None:
            break
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        ending = bool(m["end"])
        if name in HIDDEN and not ending:
            if not (name == "svg" and m["empty"]):
                at = _end_of_hidden(html, at, name, stack[-1][0] if stack else "", {*(tag for tag, _ in stack), *(+inline)})
        elif name == "br":
            parts.append("\n")
        elif name in INLINE:
            link = not ending if name == "a" else link
            inline[name] = max(0, inline[name] + (-1 if ending else 1))
        elif ending:
            close()
            if any(tag == name for tag, _ in stack):
                while stack.pop()[0] != name:
                    pass
        else:
            close()
            while stack and stack[-1][0] in CLOSES_ITSELF.get(name, ("p",)):
                stack.pop()
            if name not in VOID:
                words = {w for found in NAMES.findall(m["attributes"]) for w in re.findall("[a-z]+", "".join(found).lower())}
                own = (f"in:{name}", *sorted(f"named:{w}" for w in words))
                stack.append((name, tuple(dict.fromkeys((*(stack[-1][1] if stack else ()), *own)))))
    close()
    return blocks


def _text_features(block: Block) -> tuple[str, ...]:
    size = len(block.text)
    return ("any", f"size:{min(8, size.bit_length())}", f"links:{min(4, 4 * block.linked // max(1, size))}",
            f"end:{block.text[-1] in '.!?:;'}", f"sign:{'©' in block.text or '|' in block.text}")


@dataclass
class BlockLabeller:
    """Chain of the labels 0 (surroundings) and 1 (main text). ``weights``: how far a feature favours label 1."""

    weights: dict[str, float] = field(default_factory=dict)
    moves: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def _scores(self, blocks: list[Block]) -> list[float]:
        weight, known = self.weights.get, {}
        out = []
        for b in blocks:
            if b.around not in known:
                known[b.around] = sum(weight(f, 0.0) for f in b.around)
            out.append(known[b.around] + sum(weight(f, 0.0) for f in _text_features(b)))
        return out

    def label(self, blocks: list[Block]) -> list[int]:
        """The most likely sequence of labels; of equal ones, the one with more main text at the end."""
        if not blocks:
            return []
        (a, b), (c, d) = self.moves
        back, low, high = [], 0.0, 0.0
        for i, score in enumerate(self._scores(blocks)):
            if i:
                from_low, from_high = int(low + a < high + c), int(low + b < high + d)
                low, high = max(low + a, high + c), max(low + b, high + d)
                back.append((from_low, from_high))
            high += score
        labels = [int(high >= low)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def learn(self, pages: list[tuple[list[Block], list[int]]], epochs: int = 12, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Raise the likelihood of the labels, page by page, with forward and backward sums."""
        add = lambda x, y: max(x, y) + log(1 + exp(-abs(x - y)))
        for _ in range(epochs):
            for blocks, labels in pages:
                n, scores, m = len(blocks), self._scores(blocks), self.moves
                if not n:
                    continue
                ahead, behind = [(0.0, scores[0])], [(0.0, 0.0)]
                for s in scores[1:]:
                    x, y = ahead[-1]
                    ahead.append((add(x + m[0][0], y + m[1][0]), add(x + m[0][1], y + m[1][1]) + s))
                for s in reversed(scores[1:]):
                    x, y = behind[-1]
                    behind.append((add(m[0][0] + x, m[0][1] + s + y), add(m[1][0] + x, m[1][1] + s + y)))
                behind.reverse()
                total = add(*ahead[-1])
                moves = [[0.0, 0.0], [0.0, 0.0]]
                for i in range(1, n):
                    for p in (0, 1):
                        for q in (0, 1):
                            chance = exp(ahead[i - 1][p] + m[p][q] + (scores[i] if q else 0) + behind[i][q] - total)
                            moves[p][q] += (labels[i - 1] == p and labels[i] == q) - chance
                for i, b in enumerate(blocks):
                    step = rate * (labels[i] - exp(ahead[i][1] + behind[i][1] - total))
                    for f in (*b.around, *_text_features(b)):
                        self.weights[f] = self.weights.get(f, 0.0) * (1 - decay) + step
                self.moves = [[m[p][q] + rate * moves[p][q] / n for q in (0, 1)] for p in (0, 1)]


# Frames of labelled pages. Each @ is filled with text; 1 marks main text, 0 surroundings.
SURROUNDINGS = (
    "<nav><ul><li><a href='/'>@</a></li><li><a href='/b'>@</a></li><li><a href='/c'>@</a></li></ul></nav>",
    "<header><h1>@</h1><p>@</p></header>", "<div class='header'><div>@</div></div>", "<div id='menu'><a href='/x'>@</a> <a href='/y'>@</a></div>",
    "<aside><h2>@</h2><p>@</p></aside>", "<div class='sidebar'><p>@</p><p>@</p></div>", "<div class='ad'>@</div>", "<div class='advert banner'><p>@</p></div>",
    "<div class='cookie-notice'><p>@</p><button>@</button></div>", "<div id='consent' class='notice'>@</div>", "<div class='newsletter popup'><p>@</p></div>",
    "<form action='/s'><p>@</p><button>@</button></form>", "<section class='comments'><h3>@</h3><p>@</p><p>@</p></section>",
    "<div id='comments'><div class='comment'><p>@</p></div><div class='comment'><p>@</p></div></div>", "<div class='share social'><a href='/t'>@</a></div>",
    "<div class='related'><ul><li><a href='/r'>@</a></li></ul></div>", "<footer><p>@</p></footer>", "<footer>&copy; @</footer>", "<div class='footer'>@</div>",
    "<div class='breadcrumbs'><a href='/'>@</a></div>", "<div class='promo sponsored'>@</div>",
)
CONTENT = ("<p>@</p>", "<p>@</p><p>@</p>", "<h2>@</h2><p>@</p>", "<p><b>@</b><br>@<p>@</p>", "<ul><li>@</li><li>@</li></ul>", "<blockquote><p>@</p></blockquote>",
           "<table><tr><td>@</td><td>@</td></tr></table>", "<div>@</div>", "<pre>@</pre>", "<p><a href='/q'>@</a> @</p>")
FRAMES = ("<article><h1>@</h1>%</article>", "<main><article><h1>@</h1>%</article></main>", "<main><h1>@</h1>%</main>", "<div class='content'><h1>@</h1>%</div>",
          "<div id='main'><h2>@</h2>%</div>", "<section class='post entry'><h1>@</h1>%</section>", "<h1>@</h1>%")


def labelled_pages(count: int = 400, seed: int = 11) -> list[tuple[str, dict[str, int]]]:
    """Pages put together from the frames above, and the label of every piece of text in them."""
    rng = Random(seed)
    out = []
    for _ in range(count):
        labels: dict[str, int] = {}

        def fill(frame: str, label: int) -> str:
            def text(_: re.Match) -> str:
                words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.choice((1, 2, 6, 20, 60)))]
                words.append(str(len(labels)) + rng.choice((".", ".", "", "!")))
                labels[" ".join(words)] = label
                return " ".join(words)
            return re.sub("@", text, frame)

        inner = [fill(rng.choice(CONTENT), 1) for _ in range(rng.randint(1, 8))]
        if rng.random() < 0.3:  # an advert, a form or comments inside the article
            inner.insert(rng.randint(1, len(inner)), fill(rng.choice(SURROUNDINGS[4:16]), 0))
        before = [fill(x, 0) for x in rng.sample(SURROUNDINGS[:16], rng.randint(0, 4))]
        after = [fill(x, 0) for x in rng.sample(SURROUNDINGS[4:], rng.randint(0, 4))]
        main = fill(rng.choice(FRAMES), 1).replace("%", "".join(inner))
        out.append((f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>", labels))
    return out


def train_labeller(pages: list[tuple[str, dict[str, int]]] | None = None) -> BlockLabeller:
    """Learn from pages and the labels of their texts. A block counts as main text if most of its labelled texts do."""
    rows = []
    for html, labels in labelled_pages() if pages is None else pages:
        blocks = leaf_blocks(html)
        votes = [[label for text, label in labels.items() if text in b.text] for b in blocks]
        rows.append((blocks, [int(2 * sum(v) > len(v)) for v in votes]))
    model = BlockLabeller()
    model.learn(rows)
    return model


def extract_text(pages: DataFrame, model: BlockLabeller, html: str = "html") -> DataFrame:
    """Add ``text`` (the blocks of main text, joined by spaces) and ``n_chars`` (its code points).

    Null and empty pages, and pages without main text, have an empty text. Unclosed
    tags end with the page. All other columns stay, but for those named like the
    new ones, which are replaced.
    """

    def start():
        def work(rows: list[str | None]):
            texts = []
            for row in rows:
                blocks = leaf_blocks(row or "")
                texts.append(" ".join(b.text for b, label in zip(blocks, model.label(blocks)) if label))
            return texts, [len(t) for t in texts]

        return work

    return annotate(pages, [html], start, RESULT)
