"""Repair of conversations: cheapest edits against an exhaustive search, and the mended text."""

import hashlib
import itertools
import re

from icecap.llm.chat_repair import KINDS, BlockTables, repair

SOUND = re.compile(r"(s?(ua)+)?")


def best_by_search(kinds):
    """Every way to keep, re-role, delete and insert up to four turns; least cost, then least initials."""
    options = []
    for kind in kinds:
        late = 5 if kind > 4 else 0
        edits = [("D", 2, "")]
        if kind:
            edits += [("K", late, "suax"[(kind - 1) % 4]), ("R", 1 + late, "u"), ("R", 1 + late, "a")]
        options.append(edits)
    inserted = [[("", 0, "")] + [("I" * n, 5 * n, "".join(said)) for n in (1, 2) for said in itertools.product("ua", repeat=n)]
                for _ in range(len(kinds) + 1)]
    steps = [x for pair in zip(inserted, options) for x in pair] + [inserted[-1]]
    found = []
    for way in itertools.product(*steps):
        if SOUND.fullmatch("".join(w[2] for w in way)):
            found.append((sum(w[1] for w in way), "".join(w[0] for w in way)))
    return min(found)


def test_edits_equal_an_exhaustive_search():
    tables = BlockTables()
    for kinds in itertools.chain([()], itertools.product(range(KINDS), repeat=1), itertools.product(range(KINDS), repeat=2)):
        assert tables.cheapest_edits(bytes(kinds)) == best_by_search(kinds), kinds


def plain_edits(kinds):
    """The same costs turn by turn, carrying the least (cost, initials) for each speaker said last."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(3):
            for said, (cost, audit) in list(best.items()):
                best[follows[said]] = min(best.get(follows[said], (1e9, "")), (cost + 5, audit + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for kind in kinds:
        after = {}
        for said, (cost, audit) in best.items():
            late, role = (5 if kind > 4 else 0), "suax"[(kind - 1) % 4]
            moves = [("D", 2, said)]
            if kind:
                moves.append(("R", 1 + late, follows[said]))
                if role == follows[said] or (role == "s" and said == ""):
                    moves.append(("K", late, role))
            for initial, price, then in moves:
                after[then] = min(after.get(then, (1e9, "")), (cost + price, audit + initial))
        best = with_inserts(after)
    return min(best[said] for said in ("", "a") if said in best)


def test_long_conversations_cross_blocks():
    import random
    draw, tables = random.Random(3), BlockTables()
    for _ in range(400):
        kinds = [draw.randrange(KINDS) for _ in range(draw.randrange(3, 40))]
        assert tables.cheapest_edits(bytes(kinds)) == plain_edits(kinds)


def test_faults_and_mended_text(spark):
    # Made-up turns with one fault of each kind.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
             (1, 5, "user", " \t"), (1, 6, "user", "Bye!"), (1, 7, "user", "Bye, then."),
             (2, None, None, None), (3, 1, "assistant", "cut off"), (None, 1, "user", "Who?"), (None, 2, "assistant", "You.")]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place")
    others = spark.createDataFrame([(1,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair(turns, others).collect()}
    digest = lambda *said: hashlib.sha256("\n".join(said).encode()).hexdigest()
    assert got[1] == (2, 1, 1, 0, 3, 5, "KKKDDKR", digest(
        "system:Be kind.", "user:Hello?", "assistant:Hi.", "user:Bye!", "assistant:Bye, then."))
    assert got[2] == (0, 1, 0, 0, 0, 2, "D", digest(""))
    assert got[3] == (0, 0, 0, 1, 0, 2, "D", digest(""))
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:You."))
    assert got[9] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert repair(turns.limit(0)).count() == 0


def test_a_conversation_with_many_turns_and_a_long_text(spark):
    # Made up: 30,001 turns, of which the last has no answer.
    many = spark.range(30001).selectExpr(
        "7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "concat(IF(id = 5, repeat('word ', 400000), ''), id, '.') AS text")
    row = repair(many).first()
    assert (row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) == (0, 0, 0, 0, 2, "K" * 30000 + "D")
