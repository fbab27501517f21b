"""Common table expressions (CTEs) shared by the DuckDB reference queries in the `*_sql` modules.

They are deliberately brute force: every pair that shares a term is scored before any filtering
or ranking. That makes them an independent check on the pruning in the operators.
"""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def pieces(text: str, delimiter: str) -> str:
    """Return a SQL expression that splits `text` on `delimiter` into a list of tokens."""
    trimmed = f"rtrim({text}, '{delimiter}')"
    return f"""CASE WHEN {text} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[]
                    ELSE string_split({trimmed}, '{delimiter}') END"""


SPACE_TOKENS = pieces("text", " ")
COMMA_TOKENS = pieces("text", ",")
WORD_TOKENS = r"regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{M}\p{N}]+')"


def tfidf_ctes(
    corpus: str = "corpus", terms: str = SPACE_TOKENS, fitted_on: str = ""
) -> str:
    """Build the TF-IDF CTEs `<corpus>_counts`, `_idf`, `_weights` and `_unit`.

    A corpus has the columns (part, doc_id, text), and each `part` is weighted independently. If
    `fitted_on` names another corpus, its IDF is used instead.
    """
    return f"""
    {corpus}_counts AS (
        SELECT part, doc_id, term, count(*) AS n,
               (sum(count(*)) OVER (PARTITION BY part, doc_id))::BIGINT AS n_tokens
        FROM (SELECT part, doc_id, unnest({terms}) AS term FROM {corpus})
        GROUP BY part, doc_id, term),
    {corpus}_idf AS (
        SELECT part, term, sum(n)::BIGINT AS cf, count(*) AS df, n_docs,
               log10(n_docs / sum(n)) AS idf
        FROM {corpus}_counts
        JOIN (SELECT part, count(*) AS n_docs FROM {corpus} GROUP BY part) USING (part)
        GROUP BY part, term, n_docs),
    {corpus}_weights AS (
        SELECT part, doc_id, term, df, n / n_tokens AS tf, i.idf IS NOT NULL AS is_known,
               coalesce(i.idf, 0) AS idf, n / n_tokens * coalesce(i.idf, 0) AS weight
        FROM {corpus}_counts LEFT JOIN {fitted_on or corpus}_idf i USING (part, term)),
    {corpus}_unit AS (
        SELECT part, doc_id, term, df,
               weight / sqrt(sum(weight * weight) OVER (PARTITION BY part, doc_id)) AS weight
        FROM {corpus}_weights WHERE weight != 0)"""


def cosines(
    where: str = "q.doc_id != d.doc_id",
    queries: str = "corpus_unit",
    docs: str = "corpus_unit",
    name: str = "scores",
) -> str:
    """Build a CTE (part, query_id, doc_id, similarity) of cosines between unit vectors q and d."""
    return f"""
    {name} AS (
        SELECT part, q.doc_id AS query_id, d.doc_id, sum(q.weight * d.weight) AS similarity
        FROM {queries} q JOIN {docs} d USING (part, term) WHERE {where}
        GROUP BY part, q.doc_id, d.doc_id)"""


def ranking_cte(
    source: str = "scores",
    partition_by: str = "part, query_id",
    score: str = "similarity",
    tie_break: str = "doc_id",
    k: int | None = 10,
    name: str = "lists",
) -> str:
    """Build a CTE that ranks the rows of `source` and keeps the top k per partition."""
    return f"""
    {name} AS (
        SELECT *, row_number() OVER (
            PARTITION BY {partition_by} ORDER BY round({score}, 6) DESC, {tie_break}) AS rank
        FROM {source} {f"QUALIFY rank <= {k}" if k else ""})"""


def profiles(members: str) -> str:
    """Build the `profiles` CTE: the L2-normalized sum of each owner's document vectors.

    `members` is a query that returns (owner, doc_id).
    """
    return f"""
    profiles AS (
        SELECT part, owner AS doc_id, term,
               sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY owner)) AS weight
        FROM ({members}) JOIN corpus_unit USING (doc_id) GROUP BY part, owner, term)"""


def select_exposure(id_alias: str) -> str:
    """Build a SELECT of exposure metrics for each `corpus` document, based on `lists`."""
    return f"""
    SELECT v.doc_id AS {id_alias},
           (SELECT count(*) FROM lists WHERE query_id = v.doc_id) AS list_size,
           count(listing.rank) AS n_lists, count(back.rank) AS n_mutual,
           min(listing.rank) AS best_rank
    FROM (SELECT DISTINCT doc_id FROM corpus) v
    LEFT JOIN lists listing ON listing.doc_id = v.doc_id
    LEFT JOIN lists back ON back.query_id = v.doc_id AND back.doc_id = listing.query_id
    GROUP BY v.doc_id"""


def corpus_cte(
    table: str, id_column: str, text_column: str, name: str = "corpus", part: str = "0"
) -> str:
    """Build a corpus CTE from the rows of `table` with a non-null id, text and part."""
    return f"""
    {name} AS (
        SELECT {part} AS part, {id_column} AS doc_id, {text_column} AS text FROM {table}
        WHERE {id_column} IS NOT NULL AND {text_column} IS NOT NULL AND {part} IS NOT NULL)"""


def ordered_vendors_cte(name: str = "corpus", id_type: str = "VARCHAR") -> str:
    """Build a corpus CTE of the vendors that a customer was offered and ordered from."""
    return f"""
    {name} AS (
        SELECT 0 AS part, id::{id_type} AS doc_id, min(vendor_tag_name) AS text FROM candidates c
        WHERE vendor_tag_name IS NOT NULL AND EXISTS (
            FROM delivery_orders o WHERE o.customer_id = c.customer_id AND o.vendor_id = c.id)
        GROUP BY id)"""


def samples_cte(sizes: str) -> str:
    """Build a corpus CTE with one Poisson sample of `population` per size in the SQL list `sizes`."""
    return f"""
    poisson AS (
        SELECT size, k, sum(exp(k * ln(mean) - mean - lgamma(k + 1)))
                        OVER (PARTITION BY size ORDER BY k) AS cumulative
        FROM (SELECT size, mean, unnest(range((2 * mean + 40)::BIGINT)) AS k
              FROM (SELECT size, size / (SELECT greatest(count(*), 1) FROM population) AS mean
                    FROM (SELECT unnest({sizes})::BIGINT AS size)))),
    corpus AS (
        SELECT size AS part, doc_id, text FROM population
        JOIN poisson ON cumulative <= ('0x' || left(md5('42:' || doc_id), 8))::BIGINT / 2 ** 32)"""


BOOKS = corpus_cte("books", "isbn", "title")
DOCUMENTS = corpus_cte("documents", "doc_id", "text")
SEARCHES = corpus_cte(
    "(SELECT DISTINCT * FROM book_requests)", "request_id", "search_text", "asked"
)
VENDORS = """
    corpus AS (
        SELECT 0 AS part, id AS doc_id, min(vendor_tag_name) AS text FROM candidates
        WHERE id IS NOT NULL AND vendor_tag_name IS NOT NULL GROUP BY id)"""

WEIGHTED_BOOKS = f"{BOOKS}, {tfidf_ctes()}"
WEIGHTED_DOCUMENTS = f"{DOCUMENTS}, {tfidf_ctes()}"
WEIGHTED_VENDORS = f"{VENDORS}, {tfidf_ctes(terms=COMMA_TOKENS)}"
WEIGHTED_ORDERED_VENDORS = f"{ordered_vendors_cte()}, {tfidf_ctes(terms=COMMA_TOKENS)}"

SPLIT_LINES = f"""
    split_lines AS (
        SELECT file_name, line_no, len(fields) >= 2 AS is_accepted,
               fields[1] AS isbn, fields[2] AS title
        FROM (SELECT *, {pieces("line", ",")} AS fields FROM catalog_lines)),
    accepted_lines AS (FROM split_lines WHERE is_accepted AND line_no != 0)"""

LATEST_CHANGES = """
    last_changes AS (
        FROM book_changes
        QUALIFY row_number() OVER (
            PARTITION BY isbn ORDER BY changed_at DESC, change_id DESC) = 1)"""

EXAMPLE_SCORES = cosines(
    "q.doc_id != d.doc_id",
    """(FROM corpus_unit SEMI JOIN (SELECT part, min(doc_id) AS doc_id FROM corpus GROUP BY part)
        USING (part, doc_id))""",
)
PAIR_SCORES = cosines("q.doc_id < d.doc_id")

SELECT_LISTS = "SELECT query_id, rank, doc_id, similarity FROM lists"
SELECT_PAIRS = "SELECT query_id AS id1, doc_id AS id2, similarity FROM scores"
