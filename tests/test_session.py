import re
from pathlib import Path

from burdenhouse.session import return_freed_memory


def test_freed_native_memory_is_returned_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000
    status_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status")

    def get_resident_bytes():
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1])

    allocate = platform.allocateMemory
    copy_memory = platform.copyMemory
    free = platform.freeMemory
    blocks = [allocate(block_size) for _ in range(2_000)]
    for block in blocks:
        copy_memory(None, blocks[0], None, block, block_size)
    # Keep some blocks allocated so the allocator cannot trim the heap on its own.
    live_blocks = set(blocks[19::20])
    for block in set(blocks) - live_blocks:
        free(block)
    rss_before = get_resident_bytes()
    return_freed_memory(spark)
    released_bytes = rss_before - get_resident_bytes()
    for block in live_blocks:
        free(block)
    assert released_bytes > block_size * len(blocks) / 2
