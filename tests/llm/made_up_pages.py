"""Hand-written synthetic HTML test pages in a variety of layouts."""

TITLE = "Tides & harbours"
FIRST_PARAGRAPH = (
    "The harbour was dredged last spring, and the larger boats can now come in at low water. "
    "Their crews say that it saves them most of a day on every trip."
)
SECOND_PARAGRAPH = "Not everyone is pleased. The mud was dumped on the flats, where the oysters used to grow."
THIRD_PARAGRAPH = (
    "A count of the beds is planned for the autumn. Until then the council will not say whether "
    "the channel is to be widened further, or who would have to pay for it."
)
MAIN_TEXT = "\n".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])

_HEADING = "<h1>Tides &amp; harbours</h1>"
_PARAGRAPHS = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
_LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/>{name}</a>" for name in ("Sea", "Land", "Air"))
    + "</ul>"
)
_COMMENT_TEXT = "I have sailed there for thirty years and have never seen anything as foolish as this."
_BOILERPLATE_TEXT = "Our reporters cover the whole coast, from the estuary to the cape, every day of the week."

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Coast</title><style>p {{}}</style></head>
        <body>
        <header><h1>The Coast Paper</h1><nav>{_LINKS}</nav></header>
        <main><article><header>{_HEADING}</header><p>{FIRST_PARAGRAPH}</p>
        <aside><p>{_BOILERPLATE_TEXT}</p></aside><p>{SECOND_PARAGRAPH}</p>
        <div class="advert">Cheap rope, by the mile.</div>
        <script>document.write("<p>no</p>")</script><p>{THIRD_PARAGRAPH}</p></article>
        <section id="comments"><h2>2 responses</h2><article><b>Gull</b><p>{_COMMENT_TEXT}</p></article>
        <article><b>Tern</b><p>{_COMMENT_TEXT}</p></article></section></main>
        <footer><p>{_BOILERPLATE_TEXT}</p></footer></body></html>""",
    "named": f"""<html><body><div id="cookieNotice"><p>We store a few cookies.</p></div>
        <div class="wrap"><div id="topNav">{_LINKS}</div>
        <div class="left-sidebar"><h3>Who we are</h3><p>{_BOILERPLATE_TEXT}</p></div>
        <div class="post">{_HEADING}<div class="post-content">{_PARAGRAPHS}</div>
        <div class="share-buttons"><a>Mail</a> <a>Print</a></div></div>
        <div class="commentlist"><div><p>{_COMMENT_TEXT}</p></div></div>
        <form><label>Get the paper by mail</label><input><button>Go</button></form>
        <div id="pageFooter">Printed on the quay.</div></div></body></html>""",
    "nameless": f"""<html><body><div class="x1"><div class="q7">{_LINKS}</div></div>
        <div class="k2"><div class="z9">{_HEADING}{_PARAGRAPHS}</div>
        <div class="w4"><h3>Most read</h3>{_LINKS}</div></div>
        <div class="b3">&copy; 2020 The Coast Paper</div></body></html>""",
    "table": f"""<html><body><table><tr><td colspan=2><a>Sea</a> | <a>Land</a> | <a>Air</a>
        <tr><td>{_LINKS}<td>{_HEADING}{_PARAGRAPHS}
        <tr><td colspan=2>Copyright 2003 <a>The Coast Paper</a></table></body></html>""",
    "unclosed": f"""<body><nav>{_LINKS}</nav><!-- <p>no</p> --><article>{_HEADING}
        <p><b>{FIRST_PARAGRAPH.replace(" ", " <i></i>  ", 3)}<br><p>{SECOND_PARAGRAPH}</div><p>{THIRD_PARAGRAPH}""",
    "bare": _HEADING + _PARAGRAPHS,
}

_ARTICLE = f"<article>{_HEADING}{_PARAGRAPHS}</article>"
_PAGE_TEMPLATE = f"<nav>{_LINKS}</nav>{{}}<footer>Printed on the quay.</footer>"


def _make_article_with_insert(inserted_html: str) -> str:
    return f"<article>{_HEADING}<p>{FIRST_PARAGRAPH}</p>{inserted_html}<p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></article>"


# Misleading tag, class and id names, and boilerplate that is easily mistaken for main content.
LAYOUTS |= {
    "in one form": f"<html><body><form>{_PAGE_TEMPLATE.format(_ARTICLE)}</form></body></html>",
    "classed body": f"""<body class="single sidebar-right menu-open header-fixed cookie-consent">
        {_PAGE_TEMPLATE.format(_ARTICLE)}</body>""",
    "classed article": _PAGE_TEMPLATE.format(
        f"""<article class="post type-post tag-social category-related comments-open">
        {_HEADING}{_PARAGRAPHS}</article>"""
    ),
    "discussion": f"""<article>{_HEADING}<p>{FIRST_PARAGRAPH}</p>
        <section id="discussion"><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></section></article>""",
    "inserted advert": _PAGE_TEMPLATE.format(
        _make_article_with_insert(f'<ins class="advert">{_BOILERPLATE_TEXT}</ins>')
    ),
    "advert in a span": _PAGE_TEMPLATE.format(
        _make_article_with_insert(f'<span class="ad">{_BOILERPLATE_TEXT}</span>')
    ),
    "dialog": _PAGE_TEMPLATE.format(
        f"{_ARTICLE}<dialog open><p>{_BOILERPLATE_TEXT}</p></dialog>"
    ),
    "German comments": _PAGE_TEMPLATE.format(
        f'{_ARTICLE}<div class="kommentare"><p>{_COMMENT_TEXT}</p></div>'
    ),
}
SOURCES = ["Report of the harbour board", "Survey of the oyster beds, second edition"]
PAGE_WITH_SOURCES = _PAGE_TEMPLATE.format(
    f"""<article>{_HEADING}{_PARAGRAPHS}
    <ul>{"".join(f"<li><a href=/>{source}</a></li>" for source in SOURCES)}</ul></article>"""
)

# Held-out evaluation set: six sites, each with five kinds of boilerplate. Do not use it to tune
# the model.
_SITE_TEMPLATES = [
    """<body class="home blog has-footer-widgets"><div id="page" class="hfeed site">
    <div id="primary"><div class="hentry post-77 tag-cookies">{text}</div>{after}</div></div>""",
    """<body><form id="aspnetForm"><div id="ctl00_nav">{links}</div>
    <div id="ctl00_ContentPlaceHolder">{text}</div>{after}</form>""",
    """<body><div id="root"><div class="flex min-h-screen"><nav class="sticky top-0">{links}</nav>
    <main class="mx-auto max-w-prose"><div class="space-y-4">{text}</div></main>{after}</div>""",
    """<body class="path-node layout-one-sidebar"><div class="dialog-off-canvas-main-canvas">
    <article class="node node--promoted"><div class="field--name-body">{text}</div></article>
    {after}</div>""",
    """<body><center><div id="kopf">{links}</div><div id="inhalt">{text}</div>{after}</center>""",
    """<body class="wy-body-for-nav"><div class="wy-grid-for-nav"><nav>{links}</nav>
    <section class="wy-nav-content-wrap"><div role="main">{text}</div>{after}</section></div>""",
]
_TRAILING_BOILERPLATE = [
    f'<ol class="comment-thread"><li><cite>Gull</cite><p>{_COMMENT_TEXT}</p><li><p>{_COMMENT_TEXT}</p></ol>',
    f'<div role="complementary" class="widget-area"><h2>About</h2><p>{_BOILERPLATE_TEXT}</p>{_LINKS}</div>',
    f'<div id="consent-manager"><p>{_BOILERPLATE_TEXT}</p><button>Agree</button></div>',
    f'<div class="ad-container"><small class="sponsored-label">{_BOILERPLATE_TEXT}</small></div>',
    f'<div role="contentinfo">{_LINKS}<address>1 Quay Street. {_BOILERPLATE_TEXT}</address></div>',
]
UNSEEN_LAYOUTS = [
    template.format(text=_HEADING + _PARAGRAPHS, links=_LINKS, after=boilerplate)
    for template in _SITE_TEMPLATES
    for boilerplate in _TRAILING_BOILERPLATE
]
