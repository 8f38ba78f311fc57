import time
from pathlib import Path

from stratum.llm.blocks import frugal


def resident_mb():
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 >> 20


def test_memory_goes_back_once_idle():
    def run(batches):
        for n in batches:
            rows = [bytes([1]) * 5000 for _ in range(n)]
            yield rows[-1]  # keeps the end of the heap in use

    before = resident_mb()
    last = list(frugal(run)([40_000]))
    until = time.time() + 20
    while resident_mb() > before + 50 and time.time() < until:
        time.sleep(0.2)
    assert len(last) == 1 and resident_mb() <= before + 50
