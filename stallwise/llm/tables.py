"""Input table schemas for the corpus operators."""

from stallwise.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

LABELS = InputTable(
    "labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}
)

BENCHMARK = InputTable("benchmark", {"item_id": "bigint", "text": "string"})

EMBEDDINGS = InputTable(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "bigint"}
)

PAGES = InputTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
