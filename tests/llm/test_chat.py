"""Chat formatting: exact round trips and records of unknown layout. All turns are made up for the test."""

import json

from hypothesis import given
from hypothesis import strategies as st

from shopwright.llm.chat import UNESCAPE, chat_digests, format_chats, read_turns, render

piece = st.sampled_from(["<", "[", "\\", "|", "/", "s>", "</s>", "INST]", "[/INST]", "<<SYS>>", "<|im_start|>", "<|im_end|>\n", "\n", "%0A", "é😀", "assistant"])
text = st.lists(piece, max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), text), text), max_size=5))
def test_turns_survive_a_round_trip(turns):
    formatted, spans = render(turns)
    assert read_turns(formatted) == turns
    learnt = [UNESCAPE.sub(r"\1", formatted[s["start"]:s["end"]]) for s in spans]
    assert learnt == [t for role, t in turns if role == "assistant"]


def test_layouts_give_the_same_turns(spark):
    same = [{"prompt": "hi </s>", "response": "yo"}, {"response": "yo", "prompt": "hi </s>"}, {"instruction": "hi </s>", "output": "yo"},
            {"messages": [{"role": "user", "content": "hi </s>"}, {"role": "assistant", "content": "yo"}]},
            {"conversations": [{"from": "human", "value": "hi </s>"}, {"from": "gpt", "value": "yo"}]}]
    other = [json.dumps({"messages": []}), json.dumps({"title": "x"}), "no json", None, "3"]
    rows = [(i, r) for i, r in enumerate([*map(json.dumps, same), *other])]
    chats = format_chats(spark.createDataFrame(rows, "layout long, record string"), "layout", "record")
    found = {r["id"]: r for r in chats.collect()}
    assert len({found[i]["formatted"] for i in range(5)}) == 1 and "</s>" not in found[0]["formatted"]
    assert [found[i]["formatted"] for i in range(5, 10)] == ["", None, None, None, None]
    assert found[6]["layout"] and found[7]["layout"] is None
    assert {r["id"]: (r["n_turns"], r["loss_chars"]) for r in chat_digests(chats).collect()} == {**dict.fromkeys(range(5), (2, 2)), 5: (0, 0)}


def test_a_turn_may_lack_a_field(spark):
    record = json.dumps({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant"}, {"content": "x"}]})
    chats = format_chats(spark.createDataFrame([(1, record)], "id long, record string"), "id", "record")
    assert read_turns(chats.first()["formatted"]) == [("user", "hi"), ("assistant", ""), ("", "x")]
