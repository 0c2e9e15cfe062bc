"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each call processes the files added since the last call with the same output folder and returns the
current result. Results match the batch jobs regardless of micro-batch boundaries, out-of-order data or
duplicate delivery. No watermark is set because late rows must not be dropped. All state is stored in
keyed tables, and each micro-batch shuffles only the keys that it affects.

Static (non-streamed) tables may change between calls. The affected companies are then backfilled from
the feed's files, which must therefore remain in the input folder. Settings must not change for the
lifetime of an output folder.
"""
