from strataweave.llm.cli import main

main()
