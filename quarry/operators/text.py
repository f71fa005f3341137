"""Text cleaning, tokenising and term weighting on Spark.

Tokens are arrays produced by built-in regular-expression functions;
counting, document frequencies and weights are grouped aggregates over the
exploded (document, term) pairs.  Python runs only for the Porter stemmer,
once per distinct token, and for HTML parsing of pages.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import with_scalars

URL = r"(?i)https?://\S*"
NON_WORD = r"[^\p{L}\p{Nd}]"
FIRST_WORD = r"[\p{L}\p{Nd}@]+"
# Tokens dropped from message text.
MESSAGE_STOP_WORDS = ["a", "an", "and", "the", "of", "to", "in", "is", "for", "on", "at", "rt"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mask_urls(col: str | Column, placeholder: str = "urlplaceholder") -> Column:
    """Every run starting with http:// or https:// (any case) up to white space becomes a placeholder."""
    return F.regexp_replace(_c(col), URL, placeholder)


def normalize_text(col: str | Column, keep: str = NON_WORD) -> Column:
    """Lower-case (Unicode rules) and turn every character that is not a letter or digit into a space."""
    return F.regexp_replace(F.lower(_c(col)), keep, " ")


def split_tokens(col: str | Column) -> Column:
    """Non-empty pieces between spaces, in order."""
    return F.filter(F.split(_c(col), " "), lambda t: t != "")


def tokenize_words(col: str | Column, pattern: str = r"[\p{L}\p{Nd}]+", lower: bool = True) -> Column:
    """All matches of ``pattern`` (runs of letters and digits by default), optionally lower-cased."""
    c = F.lower(_c(col)) if lower else _c(col)
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def remove_stop_words(tokens: str | Column, words: Sequence[str]) -> Column:
    """Drop listed tokens, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(_c(tokens), lambda t: ~F.array_contains(stop, t))


def message_tokens(col: str | Column) -> Column:
    """Mask URLs, lower-case, blank out non-alphanumerics, split, drop stop words."""
    return remove_stop_words(split_tokens(normalize_text(mask_urls(col))), MESSAGE_STOP_WORDS)


def term_counts(docs: DataFrame, doc: str, tokens: str) -> DataFrame:
    """(doc, term, tf): occurrences of each term in each document."""
    return docs.select(doc, F.explode(tokens).alias("term")).groupBy(doc, "term").agg(
        F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame, doc: str) -> DataFrame:
    """(term, df, occurrences): documents containing the term and its total count."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("occurrences"))


def tf_idf(docs: DataFrame, doc: str, tokens: str) -> DataFrame:
    """Term counts and three TF-IDF weights per (document, term).

    plain  = tf * (ln(N / df) + 1), L2-normalised per document
    smooth = tf * (ln((N + 1) / (df + 1)) + 1), L2-normalised per document
    raw    = tf * ln((N + 1) / (df + 1)), not normalised
    N counts every document, including those without tokens.
    """
    tf = term_counts(docs, doc, tokens)
    dfs = document_frequency(tf, doc).select("term", "df")
    n = docs.agg(F.count(F.lit(1)).alias("__n"))
    joined = with_scalars(tf.join(dfs, "term", "inner"), n)
    plain = F.col("tf") * (F.log(F.col("__n") / F.col("df")) + 1)
    smooth = F.col("tf") * (F.log((F.col("__n") + 1) / (F.col("df") + 1)) + 1)
    raw = F.col("tf") * F.log((F.col("__n") + 1) / (F.col("df") + 1))
    w = Window.partitionBy(doc)
    out = joined.select(doc, "term", "tf", "df", plain.alias("__p"), smooth.alias("__s"), raw.alias("raw"))
    return out.select(doc, "term", F.col("tf").cast("long").alias("tf"), F.col("df").cast("long").alias("df"),
                      (F.col("__p") / F.sqrt(F.sum(F.col("__p") * F.col("__p")).over(w))).alias("plain"),
                      (F.col("__s") / F.sqrt(F.sum(F.col("__s") * F.col("__s")).over(w))).alias("smooth"),
                      "raw")


def vocabulary(docs: DataFrame, doc: str, tokens: str, size: int = 1000, max_df: float = 0.5,
               skip_top: int = 0) -> DataFrame:
    """(index, term, occurrences, df): the ``size`` most frequent terms, ties by term, skipping terms
    found in more than ``max_df`` of the documents and the ``skip_top`` most frequent."""
    tf = term_counts(docs, doc, tokens)
    stats = document_frequency(tf, doc)
    n = docs.agg(F.count(F.lit(1)).alias("__n"))
    kept = with_scalars(stats, n).where(F.col("df") <= F.col("__n") * max_df).drop("__n")
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    top = kept.orderBy(*order).limit(size + skip_top)
    ranked = top.withColumn("index", (F.row_number().over(Window.orderBy(*order)) - 1 - skip_top).cast("int"))
    return ranked.where(F.col("index") >= 0).select("index", "term", F.col("occurrences").cast("long"),
                                                     F.col("df").cast("long"))


def ngrams(tokens: str | Column, n: int = 2) -> Column:
    """Adjacent n-token sequences joined by one space."""
    t = _c(tokens)
    idx = F.sequence(F.lit(0), F.size(t) - n)
    return F.when(F.size(t) >= n, F.transform(idx, lambda i: F.concat_ws(" ", *[t[i + k] for k in range(n)]))) \
        .otherwise(F.array().cast("array<string>"))


def sentence_first_words(col: str | Column) -> Column:
    """First run of letters, digits or '@' of every piece of text between '.', '!' and '?'."""
    pieces = F.split(_c(col), "[.!?]")
    return F.transform(pieces, lambda p: F.regexp_extract(p, FIRST_WORD, 0))


def starts_with_verb(col: str | Column, verbs: Sequence[str], marker: str = "RT") -> Column:
    """Some sentence opens with ``marker`` (exact case) or, lower-cased, with a listed verb."""
    verb_list = F.array(*[F.lit(v) for v in verbs])
    return F.exists(sentence_first_words(col),
                    lambda w: (w == marker) | F.array_contains(verb_list, F.lower(w)))


ABBREVIATIONS = ["Mr", "Mrs", "Ms", "Dr", "St", "e.g", "i.e"]


def split_sentences(docs: DataFrame, doc: str, text: str, abbreviations: Sequence[str] = ABBREVIATIONS) -> DataFrame:
    """(doc, sentence_no, sentence): a sentence ends after '.', '!' or '?' (plus closing quotes or
    brackets) followed by white space or the end, except after a listed abbreviation.

    A break marker is inserted with one regular expression; look-behinds after
    the full stop keep the abbreviations together.  Pieces lose the white space
    around them, empty ones are dropped, and the rest numbered from 1 in text
    order.
    """
    guards = "".join(f"(?<!\\b{re.escape(a)}[.!?])" for a in abbreviations)
    pattern = f"(?U)([.!?]{guards}[\"'”’“»›)\\]]*)(\\s+|$)"
    marked = F.regexp_replace(F.col(text), pattern, "$1\ue000")
    strip = lambda s: F.regexp_replace(s, r"(?U)^\s+|(?<!\s)\s+$", "")
    parts = F.filter(F.transform(F.split(marked, "\ue000"), strip), lambda s: s != "")
    return docs.select(doc, F.posexplode(parts).alias("pos", "sentence")).select(
        doc, (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence")


# Pieces of the Treebank word pattern.  A mark is a token of its own wherever it stands.
_CLOSING = r"""["'”’“»›)\]}>]"""
_MARK = rf"""["%;@#$&*?!()\[\]{{}}<>]|[,:](?![0-9])|--|\.\.+|\.(?={_CLOSING}*+\z)"""
# What is cut off the end of a word: contracted verbs and "not", possessives, single closing quotes.
_ENDING = "n't|'ll|'re|'ve|'[smd]|'"
_WORD_ENDS = rf"(?=(?:{_ENDING})?(?:{_MARK}|\s|\z))"
# In order: an opening double quote (group 1), other marks, "cannot", words up to their ending.  A cut ending is then the next word.
TREEBANK_WORDS = rf"""(?iU)((?<![^\s(\[{{<])")|{_MARK}|can(?=not{_WORD_ENDS})|(?:(?!{_MARK})\S)+?{_WORD_ENDS}"""


def treebank_words(sentence: str | Column) -> Column:
    """The words and marks of one trimmed sentence by Treebank rules, in order.

    Contractions, possessives and "cannot" are cut in two, punctuation stands
    alone, and only a full stop that ends the sentence leaves its word.  Double
    quotes become two backticks where they open and two apostrophes elsewhere.
    """
    found, opening = (F.regexp_extract_all(_c(sentence), F.lit(TREEBANK_WORDS), F.lit(group)) for group in (0, 1))
    return F.zip_with(found, opening, lambda word, opens: F.when(opens != "", "``").when(word == '"', "''").otherwise(word))


def stem_vocabulary(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Add the Porter stem of each (distinct) token; Python runs once per distinct token."""
    from quarry.functions.porter import stem

    @F.pandas_udf("string")
    def porter(words: pd.Series) -> pd.Series:
        return words.map(stem)

    return tokens.withColumn("stem", porter(F.col(token)))


# English forms that no rule of spelling gives, with their dictionary forms: nouns, then verbs.
NOUN_LEMMAS = {
    "men": "man", "women": "woman", "children": "child", "people": "person", "feet": "foot", "teeth": "tooth",
    "mice": "mouse", "geese": "goose", "lives": "life", "wives": "wife", "knives": "knife", "houses": "house",
    "families": "family", "countries": "country", "cities": "city", "victims": "victim", "floods": "flood",
    "schools": "school", "roads": "road", "homes": "home", "days": "day", "years": "year", "supplies": "supply",
    "tents": "tent", "villages": "village", "areas": "area", "things": "thing", "messages": "message",
}
VERB_LEMMAS = {
    "am": "be", "is": "be", "are": "be", "was": "be", "were": "be", "been": "be", "being": "be",
    "has": "have", "had": "have", "having": "have", "does": "do", "did": "do", "done": "do", "doing": "do",
    "went": "go", "gone": "go", "goes": "go", "going": "go", "said": "say", "says": "say", "saying": "say",
    "made": "make", "making": "make", "took": "take", "taken": "take", "taking": "take", "came": "come",
    "coming": "come", "saw": "see", "seen": "see", "got": "get", "getting": "get", "gave": "give", "given": "give",
    "giving": "give", "found": "find", "needed": "need", "needs": "need", "needing": "need", "wanted": "want",
    "wants": "want", "lost": "lose", "losing": "lose", "sent": "send", "told": "tell", "died": "die", "dying": "die",
    "helped": "help", "helping": "help", "destroyed": "destroy", "living": "live", "asked": "ask", "asking": "ask",
}


def english_lexicon(spark: SparkSession) -> DataFrame:
    """(form, pos, lemma) of common English forms; words outside it stay as they are."""
    rows = [(form, pos, lemma) for pos, forms in (("n", NOUN_LEMMAS), ("v", VERB_LEMMAS)) for form, lemma in forms.items()]
    return spark.createDataFrame(rows, "form string, pos string, lemma string")


def lemmatize(docs: DataFrame, doc: str, tokens: str, lexicon: DataFrame) -> DataFrame:
    """Replace each token by its lemma, the noun reading first, then the verb; unknown tokens stay.

    Tokens are exploded with their position, joined to the lexicon, and put
    back in order per document.
    """
    best = lexicon.groupBy("form").agg(
        F.coalesce(F.min(F.when(F.col("pos") == "n", F.col("lemma"))),
                   F.min(F.when(F.col("pos") == "v", F.col("lemma")))).alias("lemma"))
    exploded = docs.select(doc, F.posexplode(tokens).alias("pos", "form"))
    mapped = exploded.join(best, "form", "left").select(doc, "pos", F.coalesce("lemma", "form").alias("lemma"))
    return mapped.groupBy(doc).agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("__l")).select(
        doc, F.col("__l.lemma").alias("lemmas"))


def text_counts(text: str | Column, html: str | Column) -> list[Column]:
    """Word runs in ``text``, and '<p>' paragraphs and '<a ' links in ``html``."""
    return [F.size(F.regexp_extract_all(_c(text), F.lit(r"[\p{L}\p{Nd}_]+"), 0)).cast("int").alias("words"),
            F.regexp_count(_c(html), F.lit("<p>")).cast("int").alias("paragraphs"),
            F.regexp_count(_c(html), F.lit("<a ")).cast("int").alias("links")]


ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def html_to_text(col: str | Column) -> Column:
    """Drop tags (keeping the text inside), decode the common entities, collapse white space."""
    c = F.regexp_replace(_c(col), r"<[^>]*>", "")
    for ent, ch in ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def _page_parser():
    """A small HTML walker (standard library) that collects visible text and repeated elements."""
    from html.parser import HTMLParser

    class Walker(HTMLParser):
        SKIP = {"script", "style", "head", "title"}
        # Elements that have no end tag.
        VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
        BLOCK = {"p", "div", "li", "ul", "ol", "nav", "article", "section", "header", "footer", "br", "tr", "td",
                 "th", "table", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "main", "aside"}

        def __init__(self, record_tag: str, record_class: str | None, within: str | None):
            super().__init__(convert_charrefs=True)
            self.record_tag, self.record_class, self.within = record_tag, record_class, within
            self.stack: list[str] = []
            self.text: list[str] = []
            self.title: list[str] = []
            self.records: list[dict] = []
            self.current: dict | None = None
            self.depth = 0

        def _gap(self, tag):
            if tag in self.BLOCK:
                self.text.append(" ")
                if self.current is not None:
                    self.current["text"].append(" ")

        def handle_starttag(self, tag, attrs):
            a = dict(attrs)
            self._gap(tag)
            if tag in self.VOID:
                return
            self.stack.append(tag)
            classes = (a.get("class") or "").split()
            inside = self.within is None or self.within in self.stack[:-1]
            if self.current is None and tag == self.record_tag and inside and (
                    self.record_class is None or self.record_class in classes):
                self.current = {"text": [], "href": None}
                self.depth = len(self.stack)
            if self.current is not None and tag == "a" and self.current["href"] is None:
                self.current["href"] = a.get("href")

        def handle_endtag(self, tag):
            self._gap(tag)
            if self.current is not None and len(self.stack) == self.depth and tag == self.record_tag:
                self.records.append({"text": " ".join("".join(self.current["text"]).split()),
                                     "href": self.current["href"]})
                self.current = None
            while self.stack:
                if self.stack.pop() == tag:
                    break

        def handle_data(self, data):
            if "title" in self.stack:
                self.title.append(data)
            if not (set(self.stack) & self.SKIP):
                self.text.append(data)
            if self.current is not None:
                self.current["text"].append(data)

    return Walker


def extract_html(pages: DataFrame, id_col: str, html_col: str, record_tag: str = "li",
                 record_class: str | None = None, within: str | None = None) -> DataFrame:
    """Page text and one record per repeated element chosen by tag (and class, and enclosing tag).

    Returns (id, record_no, kind, text, href): record 0 of a page is its
    visible text (kind 'page', title in ``href``'s place is not used); records
    1.. are the matched elements in document order (kind 'record') with their
    text and first link.  Pages are parsed on the executors, a batch at a
    time, with the standard-library HTML parser.
    """
    walker_cls = _page_parser()

    def parse(batches):
        for pdf in batches:
            out = []
            for pid, html in zip(pdf[id_col], pdf[html_col]):
                w = walker_cls(record_tag, record_class, within)
                w.feed(html or "")
                w.close()
                text = " ".join("".join(w.text).split())
                out.append((pid, 0, "page", text, " ".join("".join(w.title).split()) or None))
                for i, r in enumerate(w.records, start=1):
                    out.append((pid, i, "record", r["text"], r["href"]))
            yield pd.DataFrame(out, columns=[id_col, "record_no", "kind", "text", "href"])

    schema = f"{id_col} {pages.schema[id_col].dataType.simpleString()}, record_no int, kind string, text string, href string"
    return pages.select(id_col, html_col).mapInPandas(parse, schema)


def bag_of_words(docs: DataFrame, doc: str, tokens: str, size: int | None = None, max_df: float = 1.0,
                 skip_top: int = 0, binary: bool = False) -> DataFrame:
    """(doc, term, count) over a vocabulary of the ``size`` most frequent terms (ties by term), skipping
    terms in more than ``max_df`` of the documents and the ``skip_top`` most frequent; ``binary`` gives
    presence (1) instead of counts."""
    vocab = vocabulary(docs, doc, tokens, size=size or 2**31 - 1, max_df=max_df, skip_top=skip_top)
    counts = term_counts(docs, doc, tokens).join(vocab.select("term"), "term", "left_semi")
    return counts.select(doc, "term", (F.lit(1).cast("long") if binary else F.col("tf")).alias("count"))
