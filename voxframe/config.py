"""Constants shared by the jobs.

These values define the corpus layout and the label conventions of CTC
speech recognisers, so outputs stay comparable with existing tooling.
"""

# Where relative manifest paths live and where converted WAV files are cached.
CLIP_ROOT = "/corpus/en/clips"
CACHE_ROOT = "/corpus/en/wav"

# Recognisers in this family consume 16 kHz mono audio.
TARGET_RATE = 16000

# Characters removed from transcripts before scoring: , ? . ! - ; : "
PUNCTUATION = ',?.!-;:"'

# Word delimiter token and the special tokens of the two vocabulary styles.
WORD_DELIMITER = "|"
PAD_TOKENS = ("<pad>", "[PAD]")
UNK_TOKENS = ("<unk>", "[UNK]")
BOS_EOS_TOKENS = ("<s>", "</s>")
# Tokens appended after the characters of a vocabulary fitted on a corpus.
FITTED_SPECIALS = ("|", "[UNK]", "[PAD]")

# Padding values for model inputs and for labels ignored by the loss.
INPUT_PAD = 0.0
LABEL_IGNORE = -100

# Normalisation guard added to the variance of each waveform.
NORM_EPSILON = 1e-7

# Default seed for the seeded samples and shuffles.
DEFAULT_SEED = 42
