"""Main text of pages, on pages made up for the test."""

import random
import time

import pytest

from hourglass.llm.main_text import best_stretch, main_text, train

WEIGHTS = train()
BODY = ["Rain over the hills", "It rained for three days and the river rose above its old banks.", "Then the sun came out and people went back to their fields to look."]
BLOCKS = f"<h1>{BODY[0]}</h1><p>{BODY[1]}</p>%s<p>{BODY[2]}</p>"
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
FOOT = "<footer><p>All rights reserved by the people who made this page in the year it was made</p></footer>"


@pytest.mark.parametrize(
    "inside",
    [
        "",
        "<script>for(i=0;i<n;i++){ if (a</b/.test(s)) document.write('<p>no text</p>') }</script>",
        "<style>p > a { content: '<' }</style>",
        '<div class="ad"><p>' + "Buy the best umbrella now and stay dry all year long. " * 20 + "</p></div>",
        '<aside class="sidebar"><p>' + "Other stories that you may want to read today. " * 9 + "</p></aside>",
        "<form><label>Your address for our weekly letter about the weather in the hills and the plains</label><input name=a></form>",
        "<!-- <p>hidden</p> -->",
    ],
)
@pytest.mark.parametrize("frame", ["<article>%s</article>", "<main>%s</main>", '<div class="content">%s</div>', "%s"])
@pytest.mark.parametrize("body", ["<body>", '<body class="has-sidebar comments-open">', "<body id=with-menu>"])
def test_the_whole_article_stays(inside, frame, body):
    page = f"<html><head><title>x</title></head>{body}{MENU}{frame % (BLOCKS % inside)}{FOOT}</body></html>"
    assert main_text(page, WEIGHTS).split("\n") == BODY


def test_quotes_in_plain_values_and_odd_markup():
    assert main_text(f"<article><p data-x=it's title=\"a > b\">{BODY[1]}</p><p>{BODY[2]}</p></article>", WEIGHTS).split("\n") == BODY[1:]
    assert main_text(f"<div class='page has-sidebar'><p>{BODY[1]}</p></div>", WEIGHTS) == BODY[1]
    assert main_text("<p>1 &lt; 2 &amp; 3\n\n &gt; 2 for all readers of this page</p>", WEIGHTS) == "1 < 2 & 3 > 2 for all readers of this page"
    for page in (None, "", "<", "<p", "<script>", "</p></p>", "<p a='"):
        assert main_text(page, WEIGHTS) in ("", "<")


def test_best_stretch_equals_trying_all():
    rng = random.Random(1)
    for _ in range(500):
        scores = [float(rng.randint(-5, 5)) for _ in range(rng.randint(0, 12))]
        a, b = best_stretch(scores)
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[a:b]) == max(sums, default=0)


def test_time_grows_with_the_length_of_the_page():
    def seconds(n):
        start = time.process_time()
        assert main_text("<article>" + f"<p class=x>{BODY[1]}</p><script>a<b</script>" * n, WEIGHTS).count("\n") == n - 1
        return time.process_time() - start

    seconds(100)
    assert seconds(16000) < 60 * max(seconds(1000), 0.01)
