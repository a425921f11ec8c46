-- Lower-case substring terms of the daily news summary and of the catalyst sample.
summary_terms AS (
    SELECT ['beats', 'beat', 'upgrade', 'raises guidance', 'record profit', 'surge', 'contract win',
            'contract awarded', 'approval', 'licence granted', 'license granted', 'positive', 'strong',
            'partnership', 'merger', 'takeover', 'acquisition', 'buyback', 'dividend increase',
            'higher dividend', 'guidance raised'] AS pos,
           ['misses', 'miss', 'downgrade', 'cuts guidance', 'profit warning', 'class action', 'fraud',
            'halt', 'trading halt', 'investigation', 'recall', 'layoffs', 'termination', 'dilutive',
            'placement at discount', 'capital raising', 'suspend', 'bankruptcy', 'administration',
            'insolvency', 'loss', 'negative'] AS neg,
           ['fraud', 'bankruptcy', 'insolvency', 'administration', 'trading halt', 'class action',
            'criminal', 'suspend', 'de-list', 'delist'] AS severe,
           ['beats expectations', 'beats', 'record profit', 'above guidance',
            'misses', 'below guidance', 'profit warning',
            'capital raising', 'placement', 'rights issue', 'share issue', 'raising',
            'contract win', 'awarded', 'tender win',
            'partnership', 'merger', 'acquisition', 'takeover',
            'approval', 'licence', 'license', 'clearance', 'permit'] AS catalyst
)
