"""voxframe: speech-corpus preparation and recogniser evaluation as Spark jobs.

The package is organised by what each piece takes and returns:

* ``voxframe.functions`` -- ``Column -> Column`` expressions built only from
  Spark's own functions (text cleaning, label encoding, CTC decoding, word
  edit distance, path rules, array statistics).
* ``voxframe.operators`` -- ``DataFrame -> DataFrame`` steps (clip decoding,
  clip attachment, vocabularies, sampling, batching, padding, scoring).
* ``voxframe.sources`` -- readers and writers (manifests, clip listings,
  vocabulary JSON, example tables, WAV export, atomically published tables).
* ``voxframe.plans`` -- whole jobs over a folder of corpus tables, one per
  report or dataset a speech team asks for.
* ``voxframe.streaming`` -- Structured Streaming versions of the jobs that
  must keep up with uploads and recogniser output.
"""

__version__ = "0.1.0"
