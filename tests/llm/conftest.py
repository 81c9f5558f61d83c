import random

import pytest

# Made-up words; every text in these tests is drawn from them or written out in the test.
VOCABULARY = [a + b for a in ("ba", "ke", "li", "mo", "nu", "sa", "te", "vi") for b in ("dor", "fin", "gal", "hem", "jus", "rek", "tal", "wo")]


@pytest.fixture()
def prose():
    """A function that makes texts of so many words, in sentences of about ten."""
    dice = random.Random(5)

    def make(words: int) -> str:
        found = [dice.choice(VOCABULARY) + dice.choice(VOCABULARY) for _ in range(words)]
        return " ".join(w + "." if k % 10 == 9 else w for k, w in enumerate(found))

    return make
