"""Corpus job registry. Each job takes a SparkSession and data directory and returns a DataFrame."""

from heliolake.llm.chat import formatted_chats
from heliolake.llm.decontamination import benchmark_overlap
from heliolake.llm.html_text import page_texts
from heliolake.llm.lm_scoring import language_model_scores
from heliolake.llm.mixing import source_mixture
from heliolake.llm.pii import personal_data_spans
from heliolake.llm.quality import quality_verdicts
from heliolake.llm.sharding import document_shards
from heliolake.llm.simhash import simhash_groups
from heliolake.llm.url_filter import url_verdicts

CORPUS_JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_texts,
        quality_verdicts,
        language_model_scores,
        simhash_groups,
        benchmark_overlap,
        personal_data_spans,
        formatted_chats,
        source_mixture,
        document_shards,
    )
}
