"""Page archives by exact round trip, and main text of small pages."""

import base64
import hashlib
import time

import pytest

from kibble.llm import page_text, warc
from kibble.sources.tables import work_dir


def test_archive_gives_back_every_page(spark):
    pages = [(i, f"http://a.example/{i}", f"<p>é {i % 7}</p>" * (i % 5)) for i in range(60)]
    pages += [(100, None, None), (None, "http://b.example/ x\r\ny", "<p>no id</p>"), (3, "http://c.example", "<p>é 3</p>" * 3)]
    folder = work_dir(spark, "warc-test")
    manifest = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, file_bytes=2000, shard_bytes=500)
    assert manifest.count() > 3
    rows = warc.read_archive(manifest, folder).collect()
    assert len(rows) == len(pages)
    largest = {}
    for page_id, _, html in pages:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    by_digest = {base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(): h for h in [*largest, "<p>no id</p>"]}
    for row in rows:
        html = by_digest[row.payload_digest]
        assert row.payload_bytes == len(html.encode())
        if row.record_type == "response":
            assert row.html == html and row.refers_to is None
        else:
            assert row.refers_to == largest[html]
    assert sum(r.record_type == "response" for r in rows) == len(by_digest)


def test_the_same_pages_give_the_same_files(spark):
    pages = spark.createDataFrame([(i, "u", "x" * i) for i in range(40)], "page_id long, url string, html string")
    manifests = [sorted(map(tuple, warc.write_archive(pages.repartition(n), work_dir(spark, "warc-test"), shard_bytes=200).collect())) for n in (1, 5)]
    assert manifests[0] == manifests[1]


def test_shards_hold_the_pages_between_equal_steps_of_bytes(spark):
    sizes = [(7, 30), (-5, 10), (7, 15), (100, 25), (8, 0), (1 << 60, 200), (101, 5)]
    pages = spark.createDataFrame(sizes, "page_id long, size long").repartition(4)
    ids = sorted({page for page, _ in sizes})
    jobs = []
    for shard_bytes in (1, 40, 1000):
        shard = [sum(size for page, size in sizes if page < i) // shard_bytes for i in ids]
        spark.sparkContext.setJobGroup(f"shards of {shard_bytes}", "")
        assert warc._shard_starts(pages, shard_bytes).tolist() == [i for i, here, last in zip(ids[1:], shard[1:], shard) if here != last]
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"shards of {shard_bytes}")))
    assert jobs[0] == jobs[1] == jobs[2] > 0
    assert warc._shard_starts(pages.limit(0), 10).tolist() == []


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        ("<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>Four.</article><footer>f</footer>", "A & B\none two three\nFour."),
        ("<div class='ad'>Buy</div><div><p>Long enough prose stands here.</p><p>Short.</p></div><script>x='</p>'</script>", "Long enough prose stands here.\nShort."),
        ("<main><p>Prose.</p><form><p>Name</p></form><div class=comments><p>I disagree</p></div></main>", "Prose."),
    ],
)
def test_only_the_article_is_kept(html, text):
    assert page_text.main_text(html) == text


PROSE = "A sentence of the article that is long enough to count. " * 3


@pytest.mark.parametrize("name", ["site-content has-sidebar", "no-sidebar", "post comments-open", "social-science", "social"])
def test_an_article_stays_inside_elements_named_like_other_content(name):
    html = f"<div class='{name}'><article><p>{PROSE}</p></article><div class='comment-list'><p>{PROSE * 4}</p></div></div>"
    assert page_text.main_text(html) == PROSE.strip()


def test_a_form_around_the_page_stays_and_one_beside_the_article_goes():
    assert page_text.main_text(f"<form><div><p>{PROSE}</p><form><p>Your name</p></form></div></form>").startswith(PROSE.strip())
    assert page_text.main_text(f"<div><p>{PROSE}</p></div><form><p>Your name</p></form>") == PROSE.strip()


def test_split_columns_and_outer_headlines_belong_to_the_article():
    first, second = ["x" * 600] * 2, ["y" * 200] * 3
    rows = ["".join(f"<p>{p}</p>" for p in column) for column in (first, second)]
    menu = "<ul><li><a href=/a>One</a></li><li><a href=/b>Two</a></li></ul>"
    columns = "".join(f"<div><div>{row}</div></div>" for row in rows)
    html = f"<body>{menu}<h1><a href=/own>Headline</a></h1><div><h2>Below it</h2><div>{columns}</div>{menu}</div></body>"
    assert page_text.main_text(html).split("\n") == ["Headline", "Below it", *first, *second]


def test_side_columns_and_closing_lines_go_without_an_article_element():
    column = "<div class='col-right'><h3>Opening hours</h3><p>Mon to Fri</p><p>9 to 17</p></div>"
    html = f"<body><h1>Title</h1><div><p>{PROSE}</p><p>{PROSE}</p><p>Short.</p></div>{column}<div class='bottom'>All rights reserved.</div></body>"
    assert page_text.main_text(html).split("\n") == ["Title", PROSE.strip(), PROSE.strip(), "Short."]


@pytest.mark.parametrize("broken", ["<font>x</b>", "<span><hr>", "<i><header>", "<div><li>x</ul>"])
def test_broken_markup_takes_time_in_proportion(broken):
    start = time.process_time()
    page_text.main_text(broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 30
