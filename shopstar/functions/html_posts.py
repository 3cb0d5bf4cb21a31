"""Lenient extraction of posts from captured HTML pages.

A post is an element whose tag and ``class`` names equal a container
selector (same class names in the same order, spacing aside; an extra class
means not a post); a selector of a single class name matches any element
whose class list holds that name.  Inside a post, each field is the text of the **first**
descendant matching the field's selector, or ``''`` when there is none.
Text is every descendant text node joined in document order, with no
separator or trimming and character references decoded.  Script and style
contents are text, never markup.

Recovery from broken markup follows a simple open-element stack: an end tag
closes the nearest open element of that name (and everything opened inside
it), an end tag with no open match is ignored, void elements never open, and
elements still open at the end of the page close there.

The page is parsed once; the same pass also flags posts holding a ``span``
whose text contains one of the "See more" button labels.

``extract_posts_column`` wraps the parser as a UDF returning
``array<struct<caption, author, created_text, truncated>>``, so a whole page
table is processed in parallel, one page per row.  Pages are large: the UDF is
a plain one, whose worker holds a hundred of them at a time, where an Arrow
batch would hold ten thousand.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs

# Class attributes of the social site's search results.
POST_CONTAINER = ("div", "x1yztbdb x1n2onr6 xh8yej3 x1ja2u2z")
POST_FIELDS = {
    "caption": ("div", "x1l90r2v x1pi30zi x1swvt13 x1iorvi4"),
    "author": ("div", "xu06os2 x1ok221b"),
    "created_text": (
        "div",
        "html-div xdj266r x11i5rnm xat24cr x1mh8g0r xexx8yu x4uap5 x18d9i69 xkhd6sd x1q0g3np",
    ),
}
# Labels of the button that hides the rest of a long caption (English, Thai).
SEE_MORE_LABELS = ("See more", "ดูเพิ่มเติม")

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)

POSTS_TYPE = "array<struct<caption:string,author:string,created_text:string,truncated:boolean>>"


def class_matches(attr: str | None, selector: str) -> bool:
    """Selector rule: several names must be the element's class names in the same order;
    a single name matches any element whose class list holds it."""
    if attr is None:
        return False
    wanted = selector.split()
    names = attr.split()
    if len(wanted) > 1:
        return names == wanted
    return wanted[0] in names


class _Element:
    __slots__ = ("tag", "post", "captures", "span_text")

    def __init__(self, tag: str):
        self.tag = tag
        self.post: int | None = None
        self.captures: list[tuple[int, str]] = []
        self.span_text: list[str] | None = None


class PostParser(HTMLParser):
    """Single-pass post extractor over one page."""

    def __init__(self, container=POST_CONTAINER, fields=None, flag_tag="span", flag_labels=SEE_MORE_LABELS):
        super().__init__(convert_charrefs=True)
        self.container = container
        self.fields = fields if fields is not None else POST_FIELDS
        self.flag_tag = flag_tag
        self.flag_labels = flag_labels
        self.stack: list[_Element] = []
        self.posts: list[dict] = []
        self.open_posts: list[int] = []
        self.active: list[tuple[int, str]] = []
        self.open_spans: list[_Element] = []

    # -- tree building -------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        cls = None
        for k, v in attrs:
            if k == "class":
                cls = v if v is not None else ""
                break
        el = _Element(tag)
        for name, (ftag, fcls) in self.fields.items():
            if tag == ftag and class_matches(cls, fcls):
                for p in self.open_posts:
                    if self.posts[p][name] is None:
                        self.posts[p][name] = []
                        el.captures.append((p, name))
                        self.active.append((p, name))
        if tag == self.container[0] and class_matches(cls, self.container[1]):
            el.post = len(self.posts)
            self.posts.append({**{n: None for n in self.fields}, "truncated": False})
            self.open_posts.append(el.post)
        if tag == self.flag_tag and self.open_posts:
            el.span_text = []
            self.open_spans.append(el)
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        for p, name in self.active:
            self.posts[p][name].append(data)
        for el in self.open_spans:
            el.span_text.append(data)

    def _close(self, el: _Element):
        if el.captures:
            self.active = [c for c in self.active if c not in el.captures]
        if el.span_text is not None:
            self.open_spans.remove(el)
            text = "".join(el.span_text)
            if any(label in text for label in self.flag_labels):
                for p in self.open_posts:
                    self.posts[p]["truncated"] = True
        if el.post is not None:
            self.open_posts.remove(el.post)

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._close(self.stack.pop())
        out = []
        for post in self.posts:
            row = {n: "".join(post[n]) if post[n] is not None else "" for n in self.fields}
            row["truncated"] = post["truncated"]
            out.append(row)
        return out


def parse_posts(html: str | None, container=POST_CONTAINER, fields=None) -> list[dict]:
    """Posts of one page as dicts of field text plus ``truncated``."""
    if not html:
        return []
    parser = PostParser(container, fields)
    parser.feed(html)
    return parser.finish()


def extract_posts_column(html: Column | str, container=POST_CONTAINER, fields=None) -> Column:
    """``array<struct<caption, author, created_text, truncated>>`` of a page column.

    Custom selectors must keep the three field names; use :func:`parse_posts`
    directly for other shapes.
    """
    fields = fields if fields is not None else POST_FIELDS

    def posts(page: str | None) -> list[dict]:
        return parse_posts(page, container, fields)

    # Parsing is deterministic, but marking it otherwise keeps the optimizer
    # from copying the call into inferred filters, which would parse each page twice.
    parse = F.udf(posts, POSTS_TYPE, useArrow=False).asNondeterministic()
    return parse(F.col(html) if isinstance(html, str) else html)


ship_with_udfs(__name__)
