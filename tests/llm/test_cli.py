import os
from itertools import count

import pytest

from strataweave.llm.cli import STEPS, main
from strataweave.llm.queries import REPORTS
from strataweave.session import create_local_df
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a helper that runs a CLI step on a DataFrame and reads back its output."""
    paths = (str(tmp_path / str(number)) for number in count())

    def run_step(df, step, *options):
        input_path, output_path = next(paths), next(paths)
        df.write.parquet(input_path)
        main([step, input_path, *options, "--save", output_path, "--show", "0"])
        return spark.read.parquet(output_path)

    return run_step


def test_help_lists_every_step_and_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in STEPS + REPORTS)


def test_each_step_accepts_previous_step_output(spark, run_on):
    first_text = generate_text(1, 80)
    second_text = generate_text(2, 80)
    shared_passage = generate_text(3, 30)
    rows = [
        (1, f"{first_text}.{shared_passage}", "a"),
        (2, f"{first_text}.{shared_passage}", "a"),
        (3, "short", "a"),
    ]
    rows += [
        (4, f"{second_text}!{shared_passage}", "a"),
        (5, generate_text(5, 80), "unweighted"),
    ]
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(1)
    for step in ("filter_documents", "deduplicate_documents", "deduplicate_passages"):
        docs_df = run_on(docs_df, step)
    mixed_df = run_on(
        docs_df, "mix_documents", "a=0.5", "--budget", "9", "--passes", "3"
    )
    assert_same_rows(mixed_df, [rows[0], (4, f"{second_text}!", "a")] * 3)

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = run_on(
        mixed_df, "pack_sequences", tokenizer_path, "--capacity", "128"
    ).collect()
    assert {len(sequence.ids) for sequence in sequences} == {4 * 128}


def test_formats_chat_log(spark, run_on):
    # The conversation is synthetic test data.
    events = [(1, 0, 0, "open", "assistant", "Hel"), (1, 0, 1, "delta", None, "lo")]
    schema = "conv_id long, turn long, seq long, kind string, role string, text string"
    (chat,) = run_on(
        create_local_df(spark, events, schema), "format_chat_log"
    ).collect()
    assert chat.formatted == "<|im_start|>assistant\nHello<|im_end|>\n"
