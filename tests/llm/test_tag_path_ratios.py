"""Without class-name hints, extraction matches a ratio-only reference. Pages are synthetic."""

import html
import random
from collections import defaultdict
from xml.etree import ElementTree

import pytest

from feedmill.llm.main_text import extract_main_text

WORDS = ["river", "dam,", "town.", "why?", "a<b", "R&D", "云。", "and", "the"]


def random_page(seed: int) -> str:
    rng = random.Random(seed)

    def random_block() -> str:
        words = [
            html.escape(word) for word in rng.choices(WORDS, k=rng.choice([2, 9, 40]))
        ]
        link_prob = rng.choice([0, 0, 0.3, 0.9])
        words[1:] = [
            f'<a href="/">{w}</a>' if rng.random() < link_prob else w for w in words[1:]
        ]
        tag = rng.choice(["p", "p", "h2"])
        separator = rng.choice([" ", "\n  "])
        return f"<{tag}>{separator.join(words)}</{tag}>"

    divs = {
        name: "".join(random_block() for _ in range(rng.randint(2, 6)))
        for name in "wxyz"
    }
    return "".join(
        f'<div class="{name}">{blocks}</div>' for name, blocks in divs.items()
    )


def reference_main_text(markup: str, threshold: float) -> str:
    blocks = []
    texts_by_path = defaultdict(list)
    link_chars = defaultdict(int)
    for div in ElementTree.fromstring(f"<body>{markup}</body>"):
        for element in div:
            path, text = (div, element.tag), " ".join(
                "".join(element.itertext()).split()
            )
            blocks.append((path, text))
            texts_by_path[path].append(text)
            link_chars[path] += sum(len(link.text) for link in element)

    ratios, link_density = {}, {}
    for path, texts in texts_by_path.items():
        text = "".join(texts)
        link_density[path] = link_chars[path] / len(text)
        punctuation_score = sum(map(text.count, ",.?。")) * (1 - link_density[path]) + 1
        ratios[path] = (
            (len(text) - link_chars[path]) * punctuation_score / len(texts)
        ) ** 0.5
    max_ratio = max(ratios.values())

    def is_content(path: tuple) -> bool:
        smoothed = max(ratio for (div, _), ratio in ratios.items() if div is path[0])
        return ratios[path] == max_ratio or (
            smoothed >= threshold * max_ratio and link_density[path] < 0.6
        )

    content_indices = [i for i, (path, _) in enumerate(blocks) if is_content(path)]
    if content_indices[0] and blocks[content_indices[0] - 1][0][1] == "h2":
        content_indices.insert(0, content_indices[0] - 1)
    return "\n\n".join(blocks[i][1] for i in content_indices)


@pytest.mark.parametrize("threshold", [0.25, 0.5, 0.9])
def test_extracted_text_matches_reference(threshold):
    for page in map(random_page, range(300)):
        assert extract_main_text(page, threshold) == reference_main_text(
            page, threshold
        )
