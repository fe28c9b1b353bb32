"""Small hand-labelled web pages, made up to show usual page furniture.

``data-main`` marks the elements that hold the main text.
"""

_MENU = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
_STORY = """<h1 data-main>Storm closes the harbour</h1>
<p data-main>The harbour was closed on Monday after a storm, and ships had to wait outside until the wind fell.</p>
<p data-main>Nobody was hurt. The port said, "We expect to open again tomorrow," and asked drivers to stay away.</p>
<h2 data-main>What comes next</h2><ul><li data-main>Repairs to the crane begin this week.</li><li data-main>Ferries follow a reduced timetable.</li></ul>
<blockquote data-main>It was the worst night I remember, one sailor told us.</blockquote><p data-main>Yes.</p>
<p data-main>Divers came, too.</p><p data-main>They found nothing, so far.</p><p data-main>The search goes on.</p>"""

PAGES = (
    f"""<body><header>{_MENU}</header><div id="content">{_STORY}</div><div class="sidebar"><h3>Most read</h3><p>Ten ways to cook rice, and why you should.</p></div>
<div id="comments"><h3>Comments</h3><div class="comment"><p>I was there and it was frightening, thank you for the report.</p></div></div><div id="footer">Copyright, all rights reserved.</div></body>""",
    f"""<body><div class="cookie-notice"><p>We use cookies to improve this site. Please accept them to go on.</p><button>Accept</button></div><nav>{_MENU}</nav>
<main>{_STORY}<form class="newsletter"><p>Sign up for our letter, it is free.</p><label>Address</label></form></main><aside><p>Advertisement: buy two, get one free.</p></aside>
<section class="comments"><p>First! Great story, more of this please.</p></section><footer><p>Contact the editors, or read our terms.</p></footer></body>""",
    f"""<body><div class="banner ad">Cheap flights to the sun, book today.</div><table class="nav"><tr><td><a href="/a">Start</a></td><td><a href="/b">Archive</a></td></tr></table>
<div class="post"><article>{_STORY}</article><div class="share"><a href="/s">Share</a> <a href="/m">Mail</a></div><div class="related"><h4>Related</h4><a href="/r">Older storms, and what they cost</a></div></div>
<div class="reader-comments"><article class="comment"><p>My brother works at the port, and he says it is worse than that.</p></article></div></body>""",
    f"""<body><div role="navigation"><a href="/x">Back</a></div><div class="article-body">{_STORY}<div class="promo"><p>Subscribe now and save half the price.</p></div></div>
<div class="widget"><p>Weather: rain, twelve degrees.</p></div><div role="contentinfo">Imprint and privacy</div></body>""",
    f"""<body><nav>{_MENU}</nav><div>{_STORY}</div><footer>All rights reserved.</footer></body>""",
    f"""<body><header><p>The Coast Post, since 1901.</p></header><div class="post">{_STORY}</div><div class="comments"><p>Thanks, well written.</p></div><footer>Imprint</footer></body>""",
    f"""<body><div class="nav"><a href="/">Home</a></div>{_STORY}<div class="footer"><p>Made with care, by hand.</p></div></body>""",
)
