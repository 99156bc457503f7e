"""Labelled pages to train the main-text model on: many layouts filled with invented words."""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "al be cor da en fi gra ho in jo ka lu mi nor o pre qui ras sti tor un ver wa xi yo zen ché für ñan".split()


def labelled_pages(count: int = 400, seed: int = 3) -> Iterator[tuple[str, list[str]]]:
    """Pages as HTML, each with the texts of the blocks that belong to its article."""
    draw = random.Random(seed)
    pick = draw.choice

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick(SYLLABLES) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(low, high)))

    def sentences(low: int, high: int) -> str:
        return " ".join(words(2, 22).capitalize() + pick(["."] * 6 + ["?", "!", ":"]) for _ in range(draw.randint(low, high)))

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(draw.randint(low, high))) + "</ul>"

    def named(tag: str, names: str, inside: str) -> str:
        return f'<{tag} {pick(["class", "id"])}="{pick(names.split())}">{inside}</{tag}>'

    def article() -> tuple[str, list[str]]:
        out, main = [], []

        def block(tag: str, text: str) -> str:
            main.append(text)
            return f"<{tag}>{text}</{tag}>"

        out.append(block(pick(["h1", "h1", "h2"]), words(2, 12)))
        for _ in range(draw.choice([0, 1, 2, 4, 8, 14])):
            kind = draw.random()
            if kind < 0.75:
                out.append(block("p", pick([sentences(1, 6), words(1, 3).capitalize() + "."])))
            elif kind < 0.82:
                out.append(block("h2", words(1, 6)))
            elif kind < 0.9:
                out.append("<ul>" + "".join(block("li", words(2, 14)) for _ in range(draw.randint(2, 4))) + "</ul>")
            elif kind < 0.95:
                out.append("<blockquote>" + block("p", sentences(1, 3)) + "</blockquote>")
            else:
                out.append("<table><tr>" + "".join(block("td", words(1, 4)) for _ in range(3)) + "</tr></table>")
        return "".join(out), main

    def comments() -> str:
        inside = "".join(pick([f"<p>{sentences(1, 4)}</p>", f"<div>{words(1, 2)}</div><p>{sentences(1, 3)}</p>"]) for _ in range(draw.randint(1, 5)))
        return named(pick(["div", "section", "ol"]), "comments comment-list comment responses disqus_thread reader-comments discussion replies", f"<h3>{words(1, 2)}</h3>" + inside)

    edge = [
        lambda: f"<header><h2>{words(1, 3)}</h2>{pick(['', '<p>' + sentences(1, 1) + '</p>'])}</header>",
        lambda: f"<nav>{links(3, 9)}</nav>",
        lambda: named("div", "header masthead top-bar site-header banner", words(1, 8)),
        lambda: named(pick(["div", "ul"]), "menu nav navigation breadcrumbs navbar topnav", links(2, 6)),
        lambda: named(pick(["div", "aside", "section", "p"]), "ad ads advert advertisement sponsored promo banner-ad adbox", sentences(1, 2)),
        lambda: named("div", "cookie-notice cookie-banner notice consent alert gdpr notification", sentences(1, 2) + f"<button>{words(1, 2)}</button>"),
        lambda: f"<aside><h3>{words(1, 3)}</h3>{pick([links(2, 6), '<p>' + sentences(1, 3) + '</p>'])}</aside>",
        lambda: named("div", "sidebar side-bar widget related related-posts rail", f"<h3>{words(1, 3)}</h3>" + pick([links(2, 6), f"<p>{sentences(1, 3)}</p>"])),
        lambda: f"<form><label>{words(1, 3)}</label><p>{words(2, 9)}</p><input name=q><button>{words(1, 2)}</button></form>",
        lambda: named("div", "newsletter subscribe signup share social share-buttons login search", words(2, 12)),
        comments,
    ]
    last = [
        lambda: f"<footer>&copy; {words(1, 3)} &middot; {sentences(1, 1)}</footer>", lambda: f"<footer><p>{sentences(1, 2)}</p>{links(2, 5)}</footer>",
        lambda: named("div", "footer site-footer copyright legal bottom", f"&copy; {words(2, 8)}"),
    ]
    for _ in range(count):
        inside, main = article()
        if draw.random() < 0.25:  # adverts, notices and comments also stand inside the article's element
            inside += pick([edge[4], edge[7], edge[9], comments])()
        body = pick([
            f"<article>{inside}</article>", f"<article>{inside}</article>", f"<main>{inside}</main>", f"<main><article>{inside}</article></main>",
            named("div", "content main post article entry-content post-body story article-body", inside),
            f'<div role="main">{inside}</div>', f"<section><div>{inside}</div></section>", f"<div>{inside}</div>",
        ])
        before = "".join(part() for part in draw.sample(edge[:-1], draw.randint(0, 4)))
        after = "".join(part() for part in draw.sample(edge[4:], draw.randint(0, 3)))
        page = before + body + after + pick(last)()
        yield "<html><head><title>x</title></head><body>" + (named("div", "wrapper page container site", page) if draw.random() < 0.3 else page) + "</body></html>", main
