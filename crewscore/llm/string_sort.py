"""Front coding and merging of sorted byte-string runs using longest common prefix (LCP) lengths.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). A record is a tuple
whose first element is its sort key. A run yields ``(lcp, record)`` pairs, where ``lcp`` is the length of the
prefix shared with the previous record's key.
"""

from collections.abc import Iterator, Sequence

from crewscore.llm.batches import pack, unpack

SortedRun = Iterator[tuple[int, tuple]]

_ENDED = (-1, None)
_FIRST_LOOK = 12


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length. The first ``known`` bytes are assumed equal and skipped."""
    min_len = min(len(left), len(right))
    end = min(known + _FIRST_LOOK, min_len)
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    if not diff_bits:
        diff_bits = int.from_bytes(left[end:min_len]) ^ int.from_bytes(
            right[end:min_len]
        )
        end = min_len
    return end - (diff_bits.bit_length() + 7) // 8


def front_encode(records: Sequence[tuple]) -> bytes:
    """Serialize sorted records, omitting the prefix each string shares with its predecessor."""
    strings, *payload_columns = zip(*records)
    lcps = [0, *map(common_prefix, strings, strings[1:])]
    return pack(
        (lcps, [string[lcp:] for string, lcp in zip(strings, lcps)], *payload_columns)
    )


def read_run(packed: bytes) -> SortedRun:
    string = b""
    for lcp, suffix, *payload in zip(*unpack(packed)):
        string = string[:lcp] + suffix
        yield lcp, (string, *payload)


def merge_runs(runs: Sequence[SortedRun]) -> SortedRun:
    """Merge sorted runs with an LCP-aware loser tree, skipping prefixes already known to match.

    Each node stores the losing run and the LCP of its head with the winning head. Along the previous winner's
    path, all LCPs are relative to that winner, so the head with the longer LCP sorts first.
    Strings are compared only when the LCPs tie, starting at that offset.
    """
    n_runs = len(runs)
    heads = [None] * n_runs
    losers = [None] * n_runs
    lcps = [0] * n_runs

    def advance(run_idx: int) -> None:
        lcp, heads[run_idx] = next(runs[run_idx], _ENDED)
        node = (run_idx + n_runs) >> 1
        while node and losers[node] is not None:
            if lcps[node] > lcp:
                run_idx, lcp, losers[node], lcps[node] = (
                    losers[node],
                    lcps[node],
                    run_idx,
                    lcp,
                )
            elif lcps[node] == lcp >= 0:
                candidate_key = heads[run_idx][0]
                loser_key = heads[losers[node]][0]
                lcps[node] = offset = common_prefix(candidate_key, loser_key, lcp)
                if loser_key[offset : offset + 1] < candidate_key[offset : offset + 1]:
                    run_idx, losers[node] = losers[node], run_idx
            node >>= 1
        losers[node], lcps[node] = run_idx, lcp

    for i in range(n_runs):
        advance(i)
    while n_runs and lcps[0] >= 0:
        yield lcps[0], heads[losers[0]]
        advance(losers[0])
