"""HTML tags and CSS class names for common web page components."""

# Maps each component to its (HTML tags, common CSS class names), both space-separated.
PARTS = {
    "wrapper": (
        "main div div",
        "page wrapper container layout row main content site inner col",
    ),
    "article": (
        "article article main",
        "post entry story article content main-content text body",
    ),
    "section": (
        "section div",
        "entry-content post-body article-body text section prose chapter",
    ),
    "header": ("header", "header masthead siteheader top topbar banner branding logo"),
    "menu": (
        "nav nav menu",
        "nav menu navbar navigation breadcrumb pagination pager tabs toc",
    ),
    "sidebar": (
        "aside",
        "sidebar side-bar widget rail secondary complementary aside author-bio",
    ),
    "related": (
        "aside nav",
        "related recommended popular trending share social tags teaser",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot sponsor sponsored promo banner",
    ),
    "notice": (
        "dialog",
        "cookie consent notice alert popup modal gdpr paywall disclaimer overlay",
    ),
    "form": (
        "form form search",
        "newsletter subscribe signup login search form respond",
    ),
    "comments": (
        "section",
        "comments commentlist discussion replies responses disqus reviews",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
}
