"""The lines of an HTML page, with what its markup says about them."""

from __future__ import annotations

import html
import re

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = set("script style textarea title noframes xmp".split())
DROPPED = set("head nav footer aside button select label legend datalist dialog menu template noscript iframe object svg canvas audio video math".split())
ROLES = set("navigation banner complementary contentinfo search dialog alertdialog alert form menu menubar toolbar".split())
#: Parts of class names and ids that mark what surrounds an article.
SURROUNDINGS = set(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notification popup modal overlay sidebar widget menu nav navbar navigation breadcrumb breadcrumbs footer masthead topbar "
    "toolbar share sharing social related recommended recommendations comment comments disqus reply replies respond discussion "
    "newsletter subscribe subscription signup login search pagination pager".split()
)
#: Those that also hold for an article element: teasers and readers' comments.
NO_ARTICLE = set("ad ads advert sponsored promo related recommended comment comments reply replies teaser".split())
LAYOUT = set("has with no without".split())
#: Why text is left out.  A form is left out with all it holds, but for an article: some sites wrap the whole page in one.
SHOWN, IN_FORM, HIDDEN = 0, 1, 2


def _dropped(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element belongs to the page's surroundings."""
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", "")) or values.get("role", "").lower() in ROLES:
        return True
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        parts = {p.lower() for p in NAME_PART.findall(name)}
        if parts & (NO_ARTICLE if tag == "article" else SURROUNDINGS | ({"header"} if not in_article else set())) and not parts & LAYOUT:
            return True
    return False


def page_lines(page: str) -> tuple[list[str], bool]:
    """The page's lines outside its marked surroundings, and whether they are those of a marked article.

    A line is the text of a block: character references are decoded, white
    space becomes one space.  If the page has an ``article`` or ``main``
    element with text, only its lines are returned.  Lines inside a form count
    only if the page has no others.
    """
    inside: list[str] = []
    outside: list[str] = []
    in_form: list[str] = []
    pending: list[str] = []
    open_tags: list[tuple[str, int, bool]] = []  # name, why its text is left out, in an article
    dropped, article = SHOWN, False
    at = 0

    def end_line() -> None:
        if pending:
            line = " ".join(html.unescape("".join(pending)).split())
            if line:
                (in_form if dropped else inside if article else outside).append(line)
            pending.clear()

    while True:
        m = TAG.search(page, at)
        if dropped != HIDDEN:
            pending.append(page[at : m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closes, attributes = bool(m[1] or m[4]), m[3] or m[6] or ""
        if tag not in INLINE:
            end_line()
        if closes:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    del open_tags[k:]
                    _, dropped, article = open_tags[-1] if open_tags else ("", SHOWN, False)
                    break
        elif tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            hides = dropped != HIDDEN and _dropped(tag, attributes, article)
            if tag in INLINE and not hides:
                continue
            if hides:
                dropped = HIDDEN
            elif dropped != HIDDEN and tag in ("article", "main"):
                dropped, article = SHOWN, True
            elif dropped == SHOWN and tag == "form":
                dropped = IN_FORM
            open_tags.append((tag, dropped, article))
    end_line()
    return (inside, True) if inside else (outside or in_form, False)
