"""Tokens, toxicity, page text and quality measures on small made-up texts."""

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from promptlens.llm import page_text, pieces, quality, tokens, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "   a  b ", "\n\n x\t", "a▁b", "日本 語🎈", "<s> </s>", "\0", "x" * 3000, "²3 é\x1c \xa0y", "it's 'tis", "<|endoftext|>"]


def random_texts(n: int) -> list[str]:
    chance = random.Random(7)
    return ["".join(chance.choices("abeorst  \n.,'é日▁²3\0", k=chance.randint(1, 50))) for _ in range(n)]


def test_pieces_equal_the_library():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    own, library = pieces.PieceBpe(model, remember=50), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in ODD + random_texts(3000):
        ids = own.encode(text)
        assert ids == library.encode(text), ascii(text)
        assert own.decode(ids) == library.decode(ids)
    assert own.encode(None) == [] and own.decode(None) == ""


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(name):
    with open(os.path.join(TOKENIZERS, name), encoding="utf-8") as file:
        own = tokens.TextTokenizer(file.read())
    library = own.library
    assert own.fast
    vocabulary = [library.decode([i]) for i in range(library.get_vocab_size())]
    characters = [f"a{c}b {c} 1{c}2 I{c}S" for c in map(chr, range(0x20000)) if not "\ud800" <= c <= "\udfff"]
    long = ["a" * 50_000, ",x" * 20_000, "a" + " " * 2_000_000 + "b"]
    texts = ODD + random_texts(3000) + vocabulary + characters + long
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    for text, ids, right in zip(texts, own.encode(texts), expected):
        assert list(memoryview(ids).cast("I")) == right.ids, ascii(text[:80])
    assert own.encode([None, ""]) == [b"", b""] and own.encode([]) == []


def test_toxicity_folds_and_excepts():
    lexicon = toxicity.Lexicon({"idiot": 1.0, "trash": 1.0}, ["trash can"], cut=0.05)
    scorer = toxicity.Scorer(lexicon)
    assert scorer.score("you 1d10t") == scorer.score("you idiots") == scorer.score("you іdіоt") > 0.7  # the third has Cyrillic letters
    assert scorer.score("empty the trash can") == scorer.score(None) == scorer.score("") == 0.0
    assert scorer.score("trash " + "word " * 500) < 0.7


@pytest.mark.parametrize("disguised", ["ïdïot", "!diot", "i.d.i.o.t", "\U0001d422\U0001d41d\U0001d422\U0001d428\U0001d42d", "id\u200biot",
                                       "idi\u00adot", "IDI0T", "ｉｄｉｏｔ"])
def test_disguised_words_are_found(disguised):
    scorer = toxicity.Scorer(toxicity.Lexicon({"idiot": 1.0}))
    assert scorer.score(f"you {disguised}, go away!") > 0.7
    assert scorer.score("wow! did it rain, e.g. on the U.S. coast?") == 0


def test_lexicon_is_learned_from_inflected_forms(spark):
    # Made-up insults with changing endings, each between other words.
    chance = random.Random(3)
    word = lambda: "".join(chance.choices("aeioulmnrst", k=6))
    rows = [(" ".join([word() for _ in range(15)] + ["zorbl" + word()] * (i % 2) + [word() for _ in range(5)]), i % 2)
            for i in range(120)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int"))
    assert list(lexicon.weights) == ["zorbl"]
    assert toxicity.learn_lexicon(spark.createDataFrame([("a", 0)], "text string, toxic int")).weights == {}


def test_main_text_of_a_page():
    story = "The storm came to the coast in the night, and it was the worst of the year for the people there."
    page = f"""<html><head><title>T</title></head><body><nav><a href=1>Home</a></nav><script>"</p>"</script>
        <div class="cookie-notice">We use cookies</div><article><h1>Storm &amp; sea</h1><p>{story}<br>More&nbsp;soon.</p>
        <div class=ad>Buy!</div><p>So <b>it</b> goes.</p><section id="comments"><p>{story}</p></section></article><footer>(c)</footer>"""
    assert page_text.main_text(page) == f"Storm & sea {story} More soon. So it goes."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p") == ""


def test_unmarked_adverts_in_an_article_go():
    story = "The storm came to the coast in the night, and it was the worst of the year for the people there."
    page = f"""<article><h1><a href=1>Storm</a></h1><p>{story}</p><p><a href=2>Boots at half price</a></p><p>So it goes.</p>
        <p>Read <a href=3>the report</a> on it.</p><p>{story}</p></article>"""
    assert page_text.main_text(page) == f"Storm {story} So it goes. Read the report on it. {story}"


@pytest.mark.parametrize("story", [
    "Burza dotarła do wybrzeża nocą i była najgorsza od wielu lat, mówią mieszkańcy małego portu.",
    "暴风雨在夜间抵达海岸,当地居民说这是多年来最严重的一次,港口的渔船全部受损。",
])
def test_main_text_in_other_languages_without_an_article(story):
    page = f"""<body><div><a href=1>Start</a></div><div><a href=2>{story}</a></div><div><p>{story}</p><p>Foto: PAP</p><p>{story}</p></div>
        <div class=ad>{story}</div><footer>{story}</footer></body>"""  # made up for this test
    assert page_text.main_text(page) == f"{story} Foto: PAP {story}"


def test_quality_measures(spark):
    run = "a b c d e f g h"
    rows = [(1, f"{run} x {run}\n{run}", "en", "s"), (2, None, None, None), (3, "", "en", None),
            (4, "q" * 50000 + " #|\n \n", "en", "s"), (4, "same\nsame\n\n\nsame", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as n_words")
    got = sorted(tuple(r)[:6] for r in quality.judge(docs).collect())
    assert got == [(1, 25, 25, 0, 0, 24), (2, 0, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0), (4, 2, 50002, 2, 0, 0), (4, 3, 12, 0, 2, 0)]
    assert quality.drop_poor(docs).count() == 0 and quality.drop_poor(docs.limit(0)).columns == docs.columns


def test_unusual_texts_are_judged_by_their_own_source(spark):
    chance = random.Random(3)
    plain = lambda n: " ".join(chance.choices(["stone", "river", "cloud", "tree", "light"], k=n))  # noise around five letters
    tables = {"prose": lambda: plain(80), "code": lambda: " # ".join(plain(2) for _ in range(40)), "few": lambda: plain(80)}
    sizes = {"prose": 300, "code": 60, "few": 3}
    rows = [(f"{source} {i}", make(), source) for source, make in tables.items() for i in range(sizes[source])]
    rows += [("prose odd", tables["code"](), "prose"), ("few odd", plain(80) + " ####" * 20, "few"), ("prose long", plain(20000), "prose")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string").selectExpr("*", "'en' as lang")
    assert {r["doc_id"] for r in quality.judge(docs).filter("not kept and not base_failed").collect()} == {"prose odd", "few odd"}
    assert quality.judge(docs.limit(0)).count() == 0
