"""Small labelled table of page parts: True for main text, False for all else.

Each page is a list of parts in page order.  The pages are made up; they show the
usual layouts, with and without elements that name their purpose.
"""

PAGES = [
    [
        (False, '<header><a href="/">Morning Post</a> <span>News since 1901</span></header>'),
        (False, '<nav><ul><li><a href="/">Home</a></li><li><a href="/w">World</a></li><li><a href="/s">Sport and leisure</a></li></ul></nav>'),
        (False, '<div class="ad">Order two pairs of shoes today and pay for one.</div>'),
        (True, "<article><h1>Ferry returns</h1><p>After nine months in the yard the old ferry crossed the bay again on Monday, with some two hundred people on deck.</p>"),
        (True, "<p>It rained.</p><p>Nobody minded, said the captain, who had waited for this day since autumn and had brought his own chair.</p><p>The <a href='/t'>timetable</a> is unchanged.</p>"),
        (True, "<h2>What comes next</h2><p>Two more ships will be mended by spring.</p>"),
        (False, '<div class="share"><a href="/f">Share</a> <a href="/m">Send by mail</a></div></article>'),
        (False, '<aside><h3>Most read</h3><ul><li><a href="/1">Storm closes the harbour road for a third day</a></li><li><a href="/2">Baker wins prize</a></li></ul></aside>'),
        (False, "<footer>&copy; Morning Post. All articles are protected; write to us before you copy any of them.</footer>"),
    ],
    [
        (False, '<div id="menu"><a href="/">Start</a> | <a href="/a">Archive</a> | <a href="/k">Contact</a></div>'),
        (False, '<div class="cookie-notice"><p>We store small files on your device to remember what you like. You can refuse this at any time in the settings.</p></div>'),
        (True, '<div id="content"><h1>How to prune an apple tree</h1><p>Wait for a dry day in late winter, when the buds are still closed and the wood is easy to see.</p>'),
        (True, "<ul><li>Cut dead wood first.</li><li>Then thin out the crown, so that light reaches every branch.</li></ul><p>Rest.</p></div>"),
        (False, '<div class="comments"><h3>2 comments</h3><p>Great advice, I tried this last year and had more apples than ever before in my small garden.</p><p>Thanks!</p></div>'),
        (False, '<form action="/q"><p>Get our letter every week and never miss a tip for your garden again.</p><input name="m"></form>'),
        (False, '<div id="footer"><p>Garden pages, run by volunteers</p></div>'),
    ],
    [
        (False, '<table><tr><td><a href="/">Index</a></td><td><a href="/b">Back</a></td><td>Page 3</td></tr></table>'),
        (True, "<p>The second chapter of the report deals with the wells of the valley, most of which were dug before the road was built and are still in use today.</p>"),
        (True, "<p>Their water was tested twice a year by the school, and the results were read aloud on market days so that everyone knew where to drink.</p>"),
        (True, "<p>In dry summers three of the wells fail, and people walk to the river with carts and barrels, as their grandparents did.</p>"),
        (False, '<p><a href="/c3">Next chapter</a> <a href="/c1">Previous chapter</a></p>'),
        (False, "<p>Visits: 20,114</p>"),
    ],
    [
        (False, '<nav><a href="/de">Deutsch</a> <a href="/fr">Français</a></nav>'),
        (False, '<section class="newsletter"><p>Join forty thousand readers who get our best stories first.</p></section>'),
        (True, "<main><h1>Kleine Brücke, große Freude</h1><p>Seit Sonntag führt wieder ein Steg über den Bach.</p><p>Endlich.</p>"),
        (True, "<blockquote>Wir haben lange darauf gewartet.</blockquote><p>Gebaut haben ihn die Nachbarn selbst, an vier Wochenenden und fast ohne Geld.</p>"),
        (False, '<div class="related"><p>More on this</p><a href="/r">Why the old bridge fell, and who paid for it</a></div>'),
        (False, '<section id="comments"><p>My father helped to build the first one, so this made me very happy indeed.</p></section></main>'),
        (False, "<aside><p>Weather: light rain in the morning, sun later, wind from the west.</p></aside><footer><p>Imprint</p></footer>"),
    ],
    [
        (False, '<div><a href="/">Shop</a></div><div><a href="/n">New things</a></div><div>Call us: 555 0100</div>'),
        (True, "<div>The museum opens its new wing on Friday with forty paintings that were thought lost, among them a portrait of the founder as a child.</div>"),
        (True, "<div>Entry is free for the first week, and the curators will be there every afternoon to answer questions about the works and where they had been.</div>"),
        (False, '<div><a href="/t">Tickets</a></div><div>Follow us</div><div><a href="/x">Terms of use and privacy for visitors of this site</a></div>'),
    ],
    [
        (False, '<nav><a href="/">Blog</a> <a href="/about">About me</a></nav>'),
        (True, "<article><h1>Bread</h1><p>Flour, water, salt and a night of patience are all it takes.</p><p><a href='/oven'>My oven</a> is old.</p><p>Enjoy!</p>"),
        (True, "<h2>Notes</h2><p>Rye needs more water.</p></article>"),
        (False, '<p><a href="/older">Older entries</a></p><p>Made by hand</p>'),
    ],
    [
        (False, '<ul><li><a href="/">Front page</a></li><li><a href="/l">Letters</a></li></ul>'),
        (True, "<h1>A letter from the coast</h1><p>We arrived after dark, when the nets were already hung up to dry and the only light came from the kitchen of the inn.</p>"),
        (True, "<p>Nobody asked who we were.</p><p>There was soup, there was a stove, and there was a dog that had decided at once to sleep on my feet until the morning.</p>"),
        (False, '<ul><li><a href="/p">Print</a></li></ul><div>Page 1 of 2</div><div><a href="/2">On</a></div>'),
    ],
    [
        (False, '<div><a href="/">Home</a></div><div>Log in</div><div>Your basket is empty</div><div><a href="/h">Help</a></div>'),
        (True, '<div class="post"><div><a href="/tea">Tea</a></div><div>Short and good.</div><div>Boil the water, wait for a minute, then pour it over the leaves and leave them alone.</div></div>'),
        (False, '<div><a href="/i">Imprint</a></div><div>All rights reserved</div>'),
    ],
    [
        (False, '<div class="banner">Try our new soap, it smells of summer and costs almost nothing.</div>'),
        (True, "<p>The lighthouse keeper wrote down every ship that passed, with its flag, its course and the hour, in a hand so small that it takes a glass to read.</p>"),
        (False, '<div class="sponsor"><p>This page is paid for by the friends of the coast.</p></div>'),
        (True, "<p>His books fill a whole shelf of the town hall, and on some evenings the mayor reads from them to anyone who cares to listen.</p>"),
        (False, '<div class="sidebar"><p>Our editors pick the best walks along the shore for every season, with maps, places to eat and the times of the last bus home.</p></div>'),
        (False, '<p><a href="/z">Read how the lighthouse of the northern island was moved stone by stone, and why nobody wanted to live in it afterwards</a></p>'),
        (True, "<p>Last winter a student copied the first ten volumes, and found that he had noted the weather too, though never a word about himself.</p>"),
        (False, '<p><a href="/y">All stories about the sea, the harbour, the ships and the people who used to work on them in the old days</a></p>'),
        (False, '<div><a href="/1">boats</a> <a href="/2">bread and butter</a> <a href="/3">fish market</a> <a href="/4">old maps of the coast</a> <a href="/5">songs for two voices</a> <a href="/6">winter storms and how to sit them out</a> <a href="/7">wool</a></div>'),
        (False, '<div class="comments"><p>I knew him when I was a child, and he let me hold the lamp once while he was looking for his glasses under the table.</p></div>'),
    ],
    [
        (False, '<p><a href="/">Valley radio</a></p><div class="promo"><p>Win a trip to the mountains for two, with breakfast and a guide who knows every path.</p></div>'),
        (True, "<p>The choir of the valley sang for nine hours, so that the roof of the school can be mended.</p>"),
        (True, "<p>Every song was asked for by someone who gave a coin, and some were asked for twice.</p>"),
        (False, '<div class="ads">Warm coats for cold choirs, now half price in our shop by the station.</div>'),
        (True, "<p>By midnight the box was full, the singers were hoarse, and the headmaster had learned a new song about a goat, a bell and a very long road.</p>"),
        (False, '<p><a href="/c">Hear the choir again in our archive, together with all other evenings from the school, the church and the old mill since 1988</a></p>'),
        (False, '<p><a href="/d">Send a song to someone in the valley and choose the hour at which we should play it, free of charge for all who live here</a></p>'),
        (False, "<p>Tel. 555 0101</p>"),
    ],
    [
        (False, '<div><a href="/en">English</a></div><div class="notice"><p>This site will be closed on Sunday night between two and four, since a new machine has to be put in its place and tested.</p></div>'),
        (True, "<div><p>Snails need lime for their houses, which is why there are so many of them on old walls.</p><p>In a dry summer they close the door.</p>"),
        (True, "<p>Behind it they can wait for months, hardly breathing, until the first rain softens the seal and wakes them up.</p></div>"),
        (False, '<div><a href="/s">Slugs, snails and how to tell them apart at night, with drawings by the children of the second form and their teacher</a></div>'),
    ],
]
